-- Both sets with gaps filled by constants or by means of the train set.
-- uses: merged_sets
WITH gapped AS (SELECT * REPLACE (nullif(crs_elapsed_time, 'NaN') AS crs_elapsed_time) FROM merged_sets),
means AS (
    SELECT coalesce(avg(COLUMNS('^(?:crs_elapsed_time|hourly_.*)$')), 0) AS "\0"
    FROM (SELECT * EXCLUDE (hourly_present_weather_type, hourly_sky_conditions) FROM gapped WHERE split = 'train')
)
SELECT
    flight_key,
    split,
    coalesce(tail_num, '') AS tail_num,
    coalesce(crs_elapsed_time, mean.crs_elapsed_time) AS crs_elapsed_time,
    coalesce(hourly_altimeter_setting, mean.hourly_altimeter_setting) AS hourly_altimeter_setting,
    coalesce(hourly_precipitation, 0) AS hourly_precipitation,
    coalesce(hourly_sea_level_pressure, mean.hourly_sea_level_pressure) AS hourly_sea_level_pressure,
    coalesce(hourly_station_pressure, mean.hourly_station_pressure) AS hourly_station_pressure,
    coalesce(hourly_visibility, mean.hourly_visibility) AS hourly_visibility,
    coalesce(hourly_dew_point_temperature, trunc(mean.hourly_dew_point_temperature))::INTEGER
        AS hourly_dew_point_temperature,
    coalesce(hourly_dry_bulb_temperature, trunc(mean.hourly_dry_bulb_temperature))::INTEGER
        AS hourly_dry_bulb_temperature,
    coalesce(hourly_wet_bulb_temperature, trunc(mean.hourly_wet_bulb_temperature))::INTEGER
        AS hourly_wet_bulb_temperature,
    coalesce(hourly_relative_humidity, trunc(mean.hourly_relative_humidity))::INTEGER AS hourly_relative_humidity,
    coalesce(hourly_wind_direction, trunc(mean.hourly_wind_direction))::INTEGER AS hourly_wind_direction,
    coalesce(hourly_wind_speed, 0) AS hourly_wind_speed,
    coalesce(hourly_wind_gust_speed, 0) AS hourly_wind_gust_speed
FROM (SELECT *, (SELECT means FROM means) AS mean FROM gapped)
