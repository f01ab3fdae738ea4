-- Each flight's route and the codes that occur in its weather text.
-- uses: flight_weather_merge
SELECT
    flight_key,
    origin || '_' || dest AS route,
    (weather LIKE '%RA%')::INTEGER AS rain,
    (weather LIKE '%SN%')::INTEGER AS snow,
    (weather LIKE '%TS%')::INTEGER AS thunder,
    (weather LIKE '%FG%')::INTEGER AS fog,
    (weather LIKE '%BR%')::INTEGER AS mist,
    (weather LIKE '%FZ%')::INTEGER AS freezing,
    (weather LIKE '%BL%')::INTEGER AS blowing,
    (weather LIKE '%FU%')::INTEGER AS smoke,
    (weather LIKE '%DZ%')::INTEGER AS drizzle,
    (sky LIKE '%OVC%')::INTEGER AS overcast,
    (sky LIKE '%BKN%')::INTEGER AS broken,
    (sky LIKE '%SCT%')::INTEGER AS scattered,
    (sky LIKE '%OVC%' OR sky LIKE '%BKN%')::INTEGER AS cloudy
FROM (
    SELECT *, coalesce(hourly_present_weather_type, '') AS weather, coalesce(hourly_sky_conditions, '') AS sky
    FROM flight_weather_merge
)
