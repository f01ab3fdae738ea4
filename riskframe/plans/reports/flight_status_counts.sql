-- Raw and distinct rows per status.
SELECT dep_del15, cancelled, diverted, count(*) AS raw_rows, count(DISTINCT flights) AS distinct_flights
FROM flights
GROUP BY dep_del15, cancelled, diverted
