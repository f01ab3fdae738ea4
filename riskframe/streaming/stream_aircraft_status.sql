-- Each aircraft's last flight once all flights have arrived.
-- uses: clean_flights
SELECT tail_num, flight_key, dest, sched_arr_utc, dep_del15, arr_delay
FROM clean_flights
WHERE tail_num IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tail_num
    ORDER BY flight_date DESC NULLS LAST, sched_dep_utc DESC NULLS LAST, crs_dep_time DESC, flight_key DESC
) = 1
