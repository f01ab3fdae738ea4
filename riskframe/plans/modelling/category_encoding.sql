-- Carriers and years indexed by training frequency, with their one-hot vectors.
-- uses: split_flights
WITH counted AS (
    SELECT column_name, category, count(*) FILTER (split = 'train') AS train_rows
    FROM (
        SELECT 'op_carrier' AS column_name, op_carrier AS category, split FROM split_flights
        UNION ALL
        SELECT 'year', year::VARCHAR, split FROM split_flights
    )
    GROUP BY ALL
),
placed AS (
    SELECT
        *,
        count(*) FILTER (train_rows > 0) OVER (PARTITION BY column_name) AS seen,
        row_number() OVER (PARTITION BY column_name ORDER BY train_rows DESC, category) - 1 AS place
    FROM counted
)
SELECT
    column_name,
    category,
    train_rows,
    (CASE WHEN train_rows > 0 THEN place ELSE seen END)::INTEGER AS category_index,
    list_transform(range(seen), lambda slot: (slot = place)::DOUBLE) AS one_hot
FROM placed
