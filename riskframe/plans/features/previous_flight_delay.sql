-- Each flight's predecessor on the same aircraft, and whether its delay carries over.
-- uses: clean_flights
WITH linked AS (
    SELECT
        *,
        CASE WHEN tail_num IS NOT NULL THEN lag(flight_key) OVER (
            PARTITION BY tail_num ORDER BY flight_date NULLS FIRST, sched_dep_utc NULLS FIRST, crs_dep_time, flight_key
        ) END AS prev_flight_key
    FROM clean_flights
)
SELECT
    linked.flight_key,
    prev_flight_key,
    date_sub('minute', earlier.sched_arr_utc, linked.sched_dep_utc) AS gap_minutes,
    coalesce(
        earlier.dep_del15 = 1
            AND earlier.dest = linked.origin
            AND coalesce(gap_minutes, 0) BETWEEN 0 AND coalesce(trunc(nullif(earlier.arr_delay, 'NaN')), 0) + 90,
        false
    )::INTEGER AS prev_flight_delayed
FROM linked
LEFT JOIN clean_flights AS earlier ON earlier.flight_key = prev_flight_key
