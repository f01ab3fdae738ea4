-- Each airport's PageRank over the training flights.
-- uses: network_scores
SELECT airport, pagerank_score FROM network_scores WHERE kind = 'training' AND iteration = 20
