-- Each flight's carrier's delay rate over the day before its prediction time, in two variants.
-- uses: split_flights
SELECT
    flight_key,
    split,
    count(predict_utc) OVER last_day AS window_flights,
    avg(dep_del15) FILTER (predict_utc IS NOT NULL) OVER last_day AS mean_carrier_delay,
    avg(dep_del15) FILTER (sched_dep_utc IS NOT NULL) OVER before_blackout AS blackout_carrier_delay
FROM split_flights
WINDOW
    last_day AS (
        PARTITION BY split, op_carrier ORDER BY epoch(predict_utc) RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING
    ),
    before_blackout AS (
        PARTITION BY split, op_carrier ORDER BY epoch(sched_dep_utc) RANGE BETWEEN 93600 PRECEDING AND 7201 PRECEDING
    )
