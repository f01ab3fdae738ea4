-- The nulls in each training feature.
-- uses: exact_features
SELECT column_name, null_count, (SELECT count(*) FROM exact_features WHERE split = 'train') AS row_count
FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (split))) FROM exact_features WHERE split = 'train')
    ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
