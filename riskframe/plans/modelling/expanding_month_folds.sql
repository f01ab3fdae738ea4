-- For each month but the first, its rows and those of all earlier months.
WITH months AS (
    SELECT year, month, count(*) AS flights, count(*) FILTER (dep_del15 = 1) AS delayed
    FROM flights
    WHERE dep_del15 IN (0, 1) AND dep_delay_new IS NOT NULL
    GROUP BY ALL
)
SELECT
    count(*)::INTEGER AS fold,
    val.year AS val_year,
    val.month AS val_month,
    sum(train.flights)::BIGINT AS train_rows,
    sum(train.delayed)::BIGINT AS train_delayed,
    val.flights AS val_rows,
    val.delayed AS val_delayed
FROM months AS val
JOIN months AS train ON (train.year, train.month) < (val.year, val.month)
GROUP BY ALL
