-- The airports that have a station and the stations that serve one, with coordinates.
-- uses: airport_stations
SELECT 'airport' AS kind, airport_id, iata AS code, airport_latitude AS latitude, airport_longitude AS longitude
FROM load_airports
WHERE airport_id IN (SELECT airport_id FROM airport_stations)
UNION ALL
SELECT 'station', NULL, station_id, lat, lon
FROM station_neighbors
WHERE station_id IN (SELECT station_id FROM airport_stations)
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY lat DESC NULLS LAST, lon DESC NULLS LAST) = 1
