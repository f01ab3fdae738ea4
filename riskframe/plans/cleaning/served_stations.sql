-- The primary station of every airport that has a flown flight.
-- uses: airport_stations, flown_flights
SELECT iata, station_id, tz_timezone AS tz
FROM airport_stations
WHERE is_primary AND iata IN (SELECT origin FROM flown_flights UNION SELECT dest FROM flown_flights)
