-- Each clean flight with its origin's typed weather at the prediction time.
-- uses: clean_flights, hourly_weather
SELECT
    flight_key, dep_del15, year, quarter, month, day_of_month, day_of_week,
    flight_date, predict_utc, sched_dep_utc, sched_arr_utc,
    op_carrier, tail_num, origin, dest, crs_dep_time, crs_arr_time,
    try_cast(trunc(arr_delay) AS INTEGER) AS arr_delay,
    crs_elapsed_time, distance, distance_group,
    try_cast(regexp_extract(
        COLUMNS('^(?:elevation|hourly_(?:altimeter_setting|precipitation|.*_pressure|visibility))$'),
        '^ *([+-]?\d+(\.\d+)?) *$', 1
    ) AS DOUBLE) AS "\0",
    try_cast(regexp_extract(COLUMNS('^hourly_.*_temperature$'), '^ *([+-]?\d+) *$', 1) AS INTEGER) AS "\0",
    try_cast(regexp_extract(
        COLUMNS('^hourly_(?:relative_humidity|wind_direction|wind_speed)$'), '^ *([+-]?\d+) *$', 1
    ) AS INTEGER) AS "\0",
    try_cast(regexp_extract(hourly_wind_gust_speed, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS hourly_wind_gust_speed,
    hourly_present_weather_type, hourly_sky_conditions, station_id
FROM clean_flights
LEFT JOIN hourly_weather ON iata = origin AND hour_utc = predict_utc
