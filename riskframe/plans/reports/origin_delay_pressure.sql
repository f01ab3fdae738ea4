-- The 20 origins whose delayed training flights saw the highest lagged delay rates.
-- uses: training_flights, lagged_airport_rates
SELECT (row_number() OVER (ORDER BY round(pressure_percent, 6) DESC NULLS LAST, origin))::INTEGER AS place, *
FROM (
    SELECT
        origin,
        count(*) AS flights,
        sum(origin_percent_delayed) FILTER (dep_del15 = 1) AS delayed_rate_sum,
        100 * delayed_rate_sum / count(*) AS pressure_percent
    FROM training_flights
    JOIN lagged_airport_rates USING (flight_key, origin)
    GROUP BY origin
    HAVING max(dep_del15) = 1
)
QUALIFY place <= 20
