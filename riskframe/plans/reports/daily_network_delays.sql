-- On-time and delayed flights per calendar day.
-- uses: flown_flights
SELECT
    year, quarter, month, day_of_month, day_of_week,
    count(*) FILTER (dep_del15 = 0) AS on_time,
    count(*) FILTER (dep_del15 = 1) AS delayed,
    100 * avg(dep_del15) AS delay_percent
FROM flown_flights
GROUP BY ALL
