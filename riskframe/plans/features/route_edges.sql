-- The weighted routes of the training years.
-- uses: training_flights
SELECT
    origin,
    dest,
    count(*) AS flights,
    count(*) / sum(count(*)) OVER (PARTITION BY origin) AS out_share,
    dest NOT IN (SELECT origin FROM training_flights) AS dest_is_dangling
FROM training_flights
GROUP BY origin, dest
