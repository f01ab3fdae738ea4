-- Each carrier's trailing delay rate at each prediction time once all flights have arrived.
-- uses: clean_flights
SELECT DISTINCT
    op_carrier,
    predict_utc,
    count(*) OVER (PARTITION BY op_carrier, predict_utc) AS flights,
    count(*) OVER last_day AS window_flights,
    avg(dep_del15) OVER last_day AS mean_carrier_delay
FROM clean_flights
WHERE predict_utc IS NOT NULL
WINDOW last_day AS (PARTITION BY op_carrier ORDER BY epoch(predict_utc) RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING)
