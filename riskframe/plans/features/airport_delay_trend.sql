-- The least-squares line through each airport's daily delay rate.
-- uses: delay_series
WITH lines AS (
    SELECT
        airport,
        count(*) AS series_days,
        count(y) AS valid_points,
        avg(y) AS mean_rate,
        CASE WHEN count(y) >= 2 THEN regr_slope(y, ds - DATE '2015-01-01') END AS slope_per_day,
        CASE WHEN count(y) >= 2 THEN regr_intercept(y, ds - DATE '2015-01-01') END AS intercept
    FROM delay_series
    GROUP BY airport
)
SELECT * REPLACE (
    CASE WHEN abs(slope_per_day) < 1e-12 THEN 0 ELSE slope_per_day END AS slope_per_day,
    CASE WHEN abs(intercept) < 1e-12 THEN 0 ELSE intercept END AS intercept
)
FROM lines
