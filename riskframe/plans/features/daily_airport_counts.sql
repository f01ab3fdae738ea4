-- Flights from and to each airport per day.
-- uses: flown_flights
SELECT
    airport,
    flight_date,
    count(*) FILTER (side = 'origin') AS departures,
    count(*) FILTER (side = 'origin' AND dep_del15 = 1) AS delayed_departures,
    count(*) FILTER (side = 'dest') AS inbound,
    count(*) FILTER (side = 'dest' AND dep_del15 = 1) AS delayed_inbound
FROM (
    SELECT origin AS airport, 'origin' AS side, flight_date, dep_del15 FROM flown_flights
    UNION ALL
    SELECT dest, 'dest', flight_date, dep_del15 FROM flown_flights
)
WHERE flight_date IS NOT NULL
GROUP BY ALL
