-- Flights per destination and UTC hour of their scheduled arrival, which is the next day for overnight flights.
-- uses: clean_flights, overnight_turnarounds
SELECT
    dest,
    dest_tz,
    date_trunc('hour', rolled_arr_utc + to_minutes(crs_arr_time % 100)) AS hour_utc,
    count(*) AS flights,
    count(*) FILTER (dep_del15 = 1) AS delayed
FROM clean_flights
JOIN overnight_turnarounds USING (flight_key)
GROUP BY ALL
