-- Which set each kept flight is in.
-- uses: merged_sets
SELECT
    flight_key, split, year, dep_del15, op_carrier, origin, dest, sched_dep_utc, sched_arr_utc, predict_utc, station_id
FROM merged_sets
