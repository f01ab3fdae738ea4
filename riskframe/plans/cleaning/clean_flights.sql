-- One row per flown, labelled flight with its schedule in UTC.
-- uses: timed_flights
SELECT
    flight_key, flight_date, year, quarter, month, day_of_month, day_of_week,
    op_unique_carrier, op_carrier_airline_id, op_carrier, tail_num, origin, dest,
    crs_dep_time, crs_arr_time, arr_delay, dep_del15, crs_elapsed_time, distance, distance_group,
    origin_tz, dest_tz, utc[1] AS sched_dep_utc, utc[2] AS sched_arr_utc, utc[3] AS predict_utc
FROM timed_flights
