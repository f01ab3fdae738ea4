-- Correlations between the training flights' readings, cut to whole numbers.
-- uses: merged_sets
WITH readings AS (
    SELECT flight_key, trunc(COLUMNS('^(?:distance|elevation|hourly_.*)$')::DOUBLE) AS "\0"
    FROM (
        SELECT * EXCLUDE (hourly_present_weather_type, hourly_sky_conditions)
            REPLACE (coalesce(hourly_wind_gust_speed, 0) AS hourly_wind_gust_speed)
        FROM merged_sets
        WHERE split = 'train'
    )
),
cells AS (
    SELECT *, count(*) FILTER (isfinite(reading)) OVER (PARTITION BY flight_key) = 14 AS usable
    FROM readings UNPIVOT INCLUDE NULLS (reading FOR column_name IN (COLUMNS(* EXCLUDE (flight_key))))
)
SELECT
    a.column_name AS column_a,
    b.column_name AS column_b,
    count(*) FILTER (a.usable) AS rows_used,
    CASE WHEN count(DISTINCT a.reading) FILTER (a.usable) > 1 AND count(DISTINCT b.reading) FILTER (a.usable) > 1
        THEN corr(a.reading, b.reading) FILTER (a.usable)
    END AS correlation
FROM cells AS a
JOIN cells AS b ON a.flight_key = b.flight_key AND a.column_name < b.column_name
GROUP BY a.column_name, b.column_name
