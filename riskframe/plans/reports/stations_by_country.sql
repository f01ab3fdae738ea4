-- Station-to-airport pairs per country.
SELECT
    country,
    count(*) AS pair_rows,
    count(DISTINCT station_id) AS station_count,
    count(DISTINCT airport_id) AS airport_count
FROM station_neighbors
JOIN airports ON icao = neighbor_call AND icao NOT IN ('', '\N')
GROUP BY country
