-- The training flights in five consecutive blocks, each 80% train.
-- uses: training_flights
WITH numbered AS (
    SELECT flight_key, row_number() OVER (ORDER BY sched_dep_utc, flight_key) AS row_index, count(*) OVER () AS n
    FROM training_flights
),
blocks AS (
    SELECT *, (fold - 1) * n // 5 AS rows_before, fold * n // 5 AS last_row
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS fold FROM numbered)
)
SELECT
    flight_key,
    row_index,
    fold,
    CASE WHEN row_index - rows_before <= 4 * (last_row - rows_before) // 5 THEN 'train' ELSE 'val' END AS cv
FROM blocks
WHERE row_index > rows_before AND row_index <= last_row
