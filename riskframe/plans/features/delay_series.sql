-- The daily series of each origin airport, on which its forecast is fitted.
-- uses: lagged_airport_rates
SELECT DISTINCT origin AS airport, flight_date AS ds, origin_percent_delayed AS y
FROM lagged_airport_rates
WHERE flight_date IS NOT NULL
