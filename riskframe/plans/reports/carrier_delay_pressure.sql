-- The trailing delay rates that each carrier's delayed training flights saw.
-- uses: training_flights, carrier_trailing_delay
SELECT
    op_carrier,
    count(*) AS flights,
    sum(mean_carrier_delay) FILTER (dep_del15 = 1) AS delayed_rate_sum,
    100 * delayed_rate_sum / count(*) AS pressure_percent
FROM training_flights
JOIN carrier_trailing_delay USING (flight_key)
GROUP BY op_carrier
HAVING max(dep_del15) = 1
