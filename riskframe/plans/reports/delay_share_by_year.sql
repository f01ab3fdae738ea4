-- The share of each label, per year and overall.
-- uses: flown_flights
SELECT
    year,
    dep_del15,
    count(*) AS flights,
    100 * count(*) / sum(count(*)) OVER () AS percent_of_all,
    100 * sum(count(*)) OVER (PARTITION BY dep_del15) / sum(count(*)) OVER () AS label_percent
FROM flown_flights
GROUP BY year, dep_del15
