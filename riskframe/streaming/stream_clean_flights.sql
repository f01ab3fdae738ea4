-- What the stream has stored once all flights have arrived.
-- uses: clean_flights
SELECT
    flight_key, flight_date, op_carrier, tail_num, origin, dest, dep_del15,
    origin_tz, dest_tz, sched_dep_utc, sched_arr_utc, predict_utc
FROM clean_flights
