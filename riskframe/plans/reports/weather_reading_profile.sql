-- Nulls, numbers and other text in each hourly weather column.
-- uses: hourly_weather
SELECT
    column_name,
    count(*) - count(reading) AS null_count,
    count(parsed) AS number_count,
    count(reading) - count(parsed) AS text_count,
    min(parsed) AS min_value,
    max(parsed) AS max_value,
    avg(parsed) AS mean_value
FROM (
    SELECT *, try_cast(regexp_extract(reading, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) AS parsed
    FROM hourly_weather UNPIVOT INCLUDE NULLS (reading FOR column_name IN (COLUMNS('^(elevation|hourly_.*)$')))
)
GROUP BY column_name
