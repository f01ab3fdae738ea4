-- The rows left after each step.
-- uses: train_test_split
SELECT 'flights_raw' AS step, count(*) AS row_count FROM flights
UNION ALL SELECT 'flights_labelled', count(*) FROM flights WHERE dep_del15 IN (0, 1) AND cancelled <> 1
UNION ALL SELECT 'flights_clean', count(*) FROM clean_flights
UNION ALL SELECT 'weather_raw', count(*) FROM weather_reports
UNION ALL SELECT 'weather_routine', count(*) FROM weather_reports
    WHERE report_type = 'FM-15' AND station IN (SELECT station_id FROM served_stations)
UNION ALL SELECT 'weather_hourly', count(*) FROM hourly_weather
UNION ALL SELECT 'merged', count(*) FROM flight_weather_merge
UNION ALL SELECT 'merged_with_weather', count(station_id) FROM flight_weather_merge
UNION ALL SELECT 'train', count(*) FROM train_test_split WHERE split = 'train'
UNION ALL SELECT 'test', count(*) FROM train_test_split WHERE split = 'test'
