-- The days that each holiday covers.
SELECT holiday, covered::DATE AS event_date, count(DISTINCT ds) AS entries
FROM (
    SELECT
        holiday,
        ds,
        unnest(generate_series(ds + lower_window, coalesce(ds + upper_window, ds_upper), INTERVAL 1 DAY)) AS covered
    FROM calendar_events
)
GROUP BY ALL
