-- Each domestic airport with all its nearest stations.
-- uses: load_airports
WITH nearest AS (
    SELECT DISTINCT airport_id, station_id, iata, icao, country, timezone, tz_timezone, distance_to_neighbor
    FROM load_airports
    JOIN station_neighbors ON neighbor_call = icao
    WHERE country IN ('United States', 'Puerto Rico', 'Virgin Islands') AND NOT isnan(distance_to_neighbor)
    QUALIFY distance_to_neighbor = min(distance_to_neighbor) OVER (PARTITION BY airport_id)
)
SELECT
    *,
    iata IS NOT NULL
        AND row_number() OVER (PARTITION BY iata ORDER BY distance_to_neighbor, station_id, airport_id) = 1
        AS is_primary
FROM nearest
