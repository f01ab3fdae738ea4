-- Merged rows against clean flights, per year.
-- uses: flight_weather_merge
SELECT
    year,
    count(*) AS stored_rows,
    count(station_id) AS rows_with_weather,
    (SELECT count(*) FROM clean_flights WHERE clean_flights.year = merged.year) AS expected_rows,
    (SELECT count(*) FROM flight_weather_merge) AS total_rows
FROM flight_weather_merge AS merged
GROUP BY year
