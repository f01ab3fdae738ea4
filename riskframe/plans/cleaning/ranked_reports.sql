-- Routine reports with a valid time and the local hour they count for. A lower `precedence` wins an hour.
SELECT
    * EXCLUDE (date, report_type, rem),
    date AS report_time,
    date_trunc('hour', try_cast(date AS TIMESTAMP)) + INTERVAL 1 HOUR AS clock,
    row_number() OVER (ORDER BY
        date DESC, elevation DESC, name DESC, hourly_altimeter_setting DESC, hourly_dew_point_temperature DESC,
        hourly_dry_bulb_temperature DESC, hourly_precipitation DESC, hourly_present_weather_type DESC,
        hourly_pressure_change DESC, hourly_pressure_tendency DESC, hourly_relative_humidity DESC,
        hourly_sky_conditions DESC, hourly_sea_level_pressure DESC, hourly_station_pressure DESC,
        hourly_visibility DESC, hourly_wet_bulb_temperature DESC, hourly_wind_direction DESC,
        hourly_wind_gust_speed DESC, hourly_wind_speed DESC
    ) AS precedence
FROM weather_reports
WHERE report_type = 'FM-15'
    AND regexp_full_match(date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
    AND strftime(try_cast(date AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S') = date
