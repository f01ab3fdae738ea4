-- The merged flights once both streams have arrived.
-- uses: flight_weather_merge
SELECT
    flight_key, origin, predict_utc, station_id, hourly_dry_bulb_temperature, hourly_wind_speed,
    hourly_precipitation, hourly_visibility, hourly_present_weather_type, hourly_sky_conditions
FROM flight_weather_merge
