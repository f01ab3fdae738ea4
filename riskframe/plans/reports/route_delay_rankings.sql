-- The 20 most delayed and the 20 busiest routes of the training years.
-- uses: training_flights
WITH rates AS (
    SELECT
        origin || '_' || dest AS route,
        count(*) AS flights,
        count(*) FILTER (dep_del15 = 1) AS delayed,
        100 * delayed / count(*) AS delay_percent
    FROM training_flights
    GROUP BY route
)
SELECT 'rate' AS ranking, (row_number() OVER (ORDER BY delay_percent DESC, route))::INTEGER AS place, *
FROM rates WHERE delayed BETWEEN 1 AND flights - 1 QUALIFY place <= 20
UNION ALL
SELECT 'volume', (row_number() OVER (ORDER BY flights DESC, route))::INTEGER AS place, *
FROM rates QUALIFY place <= 20
