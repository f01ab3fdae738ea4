-- The 50 origins with the highest PageRank.
-- uses: airport_pagerank
SELECT
    (row_number() OVER (ORDER BY round(pagerank_score, 12) DESC, airport))::INTEGER AS place,
    airport,
    pagerank_score,
    count(*) AS flights
FROM airport_pagerank
JOIN training_flights ON origin = airport
GROUP BY airport, pagerank_score
QUALIFY place <= 50
