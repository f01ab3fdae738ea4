-- PageRank after each of 30 iterations in three kinds of network: all training flights, each carrier's training
-- flights, and all flights before the test year.
-- uses: training_flights
WITH RECURSIVE
routes AS (
    SELECT kind, network, origin, dest, count(*) / sum(count(*)) OVER (PARTITION BY kind, network, origin) AS part
    FROM (
        SELECT 'training' AS kind, '' AS network, origin, dest FROM training_flights
        UNION ALL SELECT 'carrier', op_carrier, origin, dest FROM training_flights
        UNION ALL SELECT 'earlier', '', origin, dest FROM flown_flights WHERE year < 2021
    )
    GROUP BY kind, network, origin, dest
),
nodes AS (
    SELECT kind, network, airport, NOT bool_or(leaving) AS dangling, count(*) OVER (PARTITION BY kind, network) AS n
    FROM (SELECT kind, network, unnest([origin, dest]) AS airport, unnest([true, false]) AS leaving FROM routes)
    GROUP BY kind, network, airport
),
scores AS (
    SELECT *, 0 AS iteration, 1 / n AS pagerank_score, 0::DOUBLE AS dangling_mass FROM nodes
    UNION ALL
    SELECT
        kind, network, airport, dangling, n,
        iteration + 1,
        0.15::DOUBLE / n + 0.85 * (coalesce(inflow, 0) + mass / n),
        mass
    FROM (SELECT *, sum(pagerank_score * dangling::INTEGER) OVER (PARTITION BY kind, network) AS mass FROM scores)
    LEFT JOIN (
        SELECT routes.kind, routes.network, dest AS airport, sum(pagerank_score * part) AS inflow
        FROM routes
        JOIN scores ON scores.kind = routes.kind AND scores.network = routes.network AND scores.airport = origin
        GROUP BY routes.kind, routes.network, dest
    ) USING (kind, network, airport)
    WHERE iteration < 30
)
SELECT * FROM scores
