-- The clean flights that are in the train or the test set.
-- uses: clean_flights
SELECT *, CASE WHEN year < 2021 THEN 'train' ELSE 'test' END AS split
FROM clean_flights
WHERE year >= 2021 OR (sched_dep_utc IS NOT NULL AND sched_arr_utc IS NOT NULL)
