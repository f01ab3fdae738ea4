-- How the previous-flight flag relates to the label.
-- uses: previous_flight_delay
SELECT
    count(*) AS flights,
    count(*) FILTER (dep_del15 = 1) AS delayed,
    count(*) FILTER (prev_flight_delayed = 1) AS flagged,
    count(*) FILTER (prev_flight_delayed = 1 AND dep_del15 = 1) AS flagged_and_delayed,
    nullif(corr(prev_flight_delayed, dep_del15), 'NaN') AS correlation
FROM clean_flights
JOIN previous_flight_delay USING (flight_key)
