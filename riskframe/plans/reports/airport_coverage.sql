-- Every airport with flights, and what is known about it.
-- uses: flown_flights, airport_stations
SELECT
    airport,
    (SELECT count(*) FROM flown_flights WHERE origin = airport) AS departures,
    (SELECT count(*) FROM flown_flights WHERE dest = airport) AS arrivals,
    EXISTS (SELECT 1 FROM load_airports WHERE iata = airport) AS is_listed,
    EXISTS (SELECT 1 FROM airport_stations WHERE iata = airport) AS has_station,
    EXISTS (SELECT 1 FROM airport_stations WHERE iata = airport AND is_primary AND tz_timezone IS NOT NULL) AS has_zone
FROM (SELECT origin AS airport FROM flown_flights UNION SELECT dest FROM flown_flights)
