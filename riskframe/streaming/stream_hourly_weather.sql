-- The winning report of each station and local hour once all reports have arrived.
-- uses: ranked_reports
SELECT
    station,
    strftime(clock, '%Y-%m-%dT%H:%M:%S') AS local_hour,
    report_time,
    * EXCLUDE (station, report_time, clock, precedence)
FROM ranked_reports
QUALIFY row_number() OVER (PARTITION BY station, clock ORDER BY precedence) = 1
