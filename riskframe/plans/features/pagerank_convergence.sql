-- The scores after every iteration, over all flights before the test year.
-- uses: network_scores
SELECT iteration, airport, pagerank_score, dangling_mass FROM network_scores WHERE kind = 'earlier' AND iteration > 0
