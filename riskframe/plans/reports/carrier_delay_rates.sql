-- Carriers by their share of delayed flights.
-- uses: flown_flights
SELECT *, (row_number() OVER (ORDER BY delay_percent DESC, op_carrier_airline_id))::INTEGER AS place
FROM (
    SELECT
        op_carrier_airline_id,
        count(*) AS flights,
        count(*) FILTER (dep_del15 = 1) AS delayed,
        100 * delayed / count(*) AS delay_percent
    FROM flown_flights
    GROUP BY op_carrier_airline_id
    HAVING count(DISTINCT dep_del15) = 2
)
