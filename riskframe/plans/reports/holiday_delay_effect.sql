-- Delays on travel days and on other days.
-- uses: training_flights
SELECT
    coalesce(flight_date IN (SELECT ds FROM calendar_events WHERE holiday = 'travel'), false)::INTEGER
        AS holiday_period,
    count(*) AS flights,
    count(*) FILTER (dep_del15 = 1) AS delayed,
    100 * delayed / count(*) AS delay_percent
FROM training_flights
GROUP BY holiday_period
