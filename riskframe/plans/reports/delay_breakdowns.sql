-- On-time and delayed flights by each of six columns.
-- uses: clean_flights
SELECT
    dimension,
    coalesce(as_text, 'unknown') AS dimension_value,
    count(*) FILTER (dep_del15 = 0) AS on_time,
    count(*) FILTER (dep_del15 = 1) AS delayed
FROM (
    SELECT dep_del15, COLUMNS('^(quarter|month|day_of_month|day_of_week|distance_group|origin_tz)$')::VARCHAR
    FROM clean_flights
) UNPIVOT INCLUDE NULLS (as_text FOR dimension IN (COLUMNS(* EXCLUDE (dep_del15))))
GROUP BY ALL
