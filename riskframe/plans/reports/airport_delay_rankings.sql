-- The 20 most delayed and the 20 busiest origins.
-- uses: flown_flights
WITH rates AS (
    SELECT
        origin,
        count(*) AS flights,
        count(*) FILTER (dep_del15 = 1) AS delayed,
        100 * delayed / count(*) AS delay_percent
    FROM flown_flights
    GROUP BY origin
)
SELECT 'rate' AS ranking, (row_number() OVER (ORDER BY delay_percent DESC, origin))::INTEGER AS place, *
FROM rates WHERE delayed BETWEEN 1 AND flights - 1 QUALIFY place <= 20
UNION ALL
SELECT 'volume', (row_number() OVER (ORDER BY flights DESC, origin))::INTEGER AS place, *
FROM rates QUALIFY place <= 20
