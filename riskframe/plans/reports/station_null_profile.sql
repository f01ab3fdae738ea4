-- The nulls in each column of the resolved stations.
-- uses: airport_stations
SELECT column_name, null_count, (SELECT count(*) FROM airport_stations) AS row_count
FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM airport_stations)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
