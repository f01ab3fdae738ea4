-- Each airport's PageRank within each carrier's network.
-- uses: network_scores
SELECT network AS op_carrier, airport, pagerank_score FROM network_scores WHERE kind = 'carrier' AND iteration = 20
