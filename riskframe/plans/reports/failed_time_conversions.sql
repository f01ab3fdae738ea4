-- The ends of flights that have no UTC time, by airport and reason.
-- uses: clean_flights
SELECT
    airport,
    flight_end,
    CASE WHEN flight_date IS NULL THEN 'bad_date' WHEN tz IS NULL THEN 'no_zone' ELSE 'bad_clock' END AS reason,
    count(*) AS flights,
    count(*) FILTER (year < 2021) AS train_flights
FROM (
    SELECT origin AS airport, 'departure' AS flight_end, origin_tz AS tz, flight_date, year
    FROM clean_flights WHERE sched_dep_utc IS NULL
    UNION ALL
    SELECT dest, 'arrival', dest_tz, flight_date, year FROM clean_flights WHERE sched_arr_utc IS NULL
)
GROUP BY ALL
