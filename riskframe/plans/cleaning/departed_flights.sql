-- Flown flights with their prediction time and the minute at which they left.
-- uses: timed_flights
SELECT
    *,
    utc[3] AS predict_utc,
    CASE WHEN dep_delay_new >= 0 AND epoch(utc[1]) + 60 * (crs_dep_time % 100 + floor(dep_delay_new)) < 253402300800
        THEN utc[1] + to_minutes(crs_dep_time % 100 + floor(dep_delay_new)::BIGINT)
    END AS left_utc
FROM timed_flights
