-- The span and the missing hours of each airport's weather.
-- uses: hourly_weather
SELECT
    iata,
    min(hour_utc) AS first_hour,
    max(hour_utc) AS last_hour,
    count(*) AS reported_hours,
    date_sub('hour', first_hour, last_hour) + 1 - reported_hours AS missing_hours,
    (SELECT min(hour_utc) FROM hourly_weather) AS overall_first_hour,
    (SELECT max(hour_utc) FROM hourly_weather) AS overall_last_hour
FROM hourly_weather
GROUP BY iata
