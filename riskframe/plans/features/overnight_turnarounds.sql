-- The previous-flight flag with overnight arrivals moved to the next day.
-- uses: timed_flights, previous_flight_delay
WITH rolled AS (
    SELECT
        *,
        coalesce(utc[2] < utc[1], false) AS is_overnight,
        CASE WHEN utc[2] < utc[1] THEN utc[4] ELSE utc[2] END AS rolled_arr_utc
    FROM timed_flights
)
SELECT
    rolled.flight_key,
    rolled.is_overnight,
    rolled.rolled_arr_utc,
    date_sub('minute', earlier.rolled_arr_utc, rolled.utc[1]) AS gap_minutes,
    coalesce(
        earlier.dep_del15 = 1
            AND earlier.dest = rolled.origin
            AND coalesce(gap_minutes, 0) BETWEEN 0 AND coalesce(trunc(nullif(earlier.arr_delay, 'NaN')), 0) + 90,
        false
    )::INTEGER AS prev_flight_delayed
FROM rolled
JOIN (SELECT flight_key, prev_flight_key FROM previous_flight_delay) USING (flight_key)
LEFT JOIN rolled AS earlier ON earlier.flight_key = prev_flight_key
