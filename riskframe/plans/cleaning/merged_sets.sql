-- The merged flights that are in the train or the test set.
-- uses: flight_weather_merge, split_flights
SELECT flight_weather_merge.*, split FROM flight_weather_merge JOIN split_flights USING (flight_key)
