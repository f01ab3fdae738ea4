-- The last weather at or before each flight's prediction time, at both ends.
-- uses: clean_flights, hourly_weather
SELECT
    flight_key,
    origins.hour_utc AS origin_hour_utc,
    date_sub('minute', origins.hour_utc, predict_utc) AS origin_age_minutes,
    origins.hourly_present_weather_type AS origin_weather_type,
    origins.hourly_sky_conditions AS origin_sky_conditions,
    dests.hour_utc AS dest_hour_utc,
    date_sub('minute', dests.hour_utc, predict_utc) AS dest_age_minutes,
    dests.hourly_present_weather_type AS dest_weather_type,
    dests.hourly_sky_conditions AS dest_sky_conditions
FROM clean_flights
ASOF LEFT JOIN hourly_weather AS origins ON origins.iata = origin AND predict_utc >= origins.hour_utc
ASOF LEFT JOIN hourly_weather AS dests ON dests.iata = dest AND predict_utc >= dests.hour_utc
