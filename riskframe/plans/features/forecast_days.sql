-- The days for which each airport has a forecast.
-- uses: delay_series
WITH history AS (
    SELECT * FROM delay_series WHERE ds < DATE '2022-01-01' QUALIFY count(y) OVER (PARTITION BY airport) >= 2
)
SELECT * FROM history
UNION ALL
SELECT airport, last_day + unnest(generate_series(1, 200))::INTEGER, NULL
FROM (SELECT airport, max(ds) AS last_day FROM history GROUP BY airport)
