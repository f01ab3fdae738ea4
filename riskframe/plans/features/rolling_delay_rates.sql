-- Delay rates of each flight's origin and carrier over 1, 7 and 30 days before its prediction time.
-- uses: clean_flights
WITH timeline AS (
    SELECT NULL AS flight_key, origin, op_carrier, epoch(sched_dep_utc) AS second, dep_del15
    FROM clean_flights
    WHERE sched_dep_utc IS NOT NULL
    UNION ALL
    SELECT flight_key, origin, op_carrier, epoch(predict_utc), NULL FROM clean_flights
)
SELECT
    flight_key,
    avg(dep_del15) OVER (same_origin RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING) AS origin_rate_1d,
    avg(dep_del15) OVER (same_origin RANGE BETWEEN 7 * 86400 PRECEDING AND 1 PRECEDING) AS origin_rate_7d,
    avg(dep_del15) OVER (same_origin RANGE BETWEEN 30 * 86400 PRECEDING AND 1 PRECEDING) AS origin_rate_30d,
    avg(dep_del15) OVER (same_carrier RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING) AS carrier_rate_1d,
    avg(dep_del15) OVER (same_carrier RANGE BETWEEN 7 * 86400 PRECEDING AND 1 PRECEDING) AS carrier_rate_7d,
    avg(dep_del15) OVER (same_carrier RANGE BETWEEN 30 * 86400 PRECEDING AND 1 PRECEDING) AS carrier_rate_30d
FROM timeline
WINDOW same_origin AS (PARTITION BY origin ORDER BY second), same_carrier AS (PARTITION BY op_carrier ORDER BY second)
QUALIFY flight_key IS NOT NULL
