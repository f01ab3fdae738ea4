-- On-time and delayed flights per distance band and exact distance.
-- uses: flown_flights
SELECT
    distance_group, distance,
    count(*) FILTER (dep_del15 = 0) AS on_time,
    count(*) FILTER (dep_del15 = 1) AS delayed,
    100 * avg(dep_del15) AS delay_percent
FROM flown_flights
GROUP BY ALL
