-- What the default query over the stages gives: each clean flight is looked up among the features.
-- uses: clean_flights, exact_features, airport_stations
SELECT
    clean.origin,
    clean.year,
    airport_stations.station_id,
    count(*) AS flights,
    count(featured.flight_key) AS feature_rows,
    count(*) FILTER (featured.flight_key IS NULL) AS lost_rows,
    count(featured.flight_key) FILTER (origin_forecast_trend IS NULL) AS no_forecast_rows,
    avg(mean_carrier_delay) AS avg_carrier_delay
FROM clean_flights AS clean
LEFT JOIN exact_features AS featured ON featured.flight_key = clean.flight_key
LEFT JOIN airport_stations ON iata = clean.origin AND is_primary
GROUP BY ALL
