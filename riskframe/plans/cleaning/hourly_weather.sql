-- The latest routine report per served airport and UTC hour.
-- uses: ranked_reports, served_stations
SELECT
    iata,
    timezone('UTC', CASE
        WHEN timezone(tz, timezone(tz, clock - INTERVAL 3 HOUR) + INTERVAL 3 HOUR) = clock
            THEN timezone(tz, clock - INTERVAL 3 HOUR) + INTERVAL 3 HOUR
        ELSE timezone(tz, clock)
    END) AS hour_utc,
    station_id,
    report_time,
    ranked_reports.* EXCLUDE (station, report_time, clock, precedence)
FROM ranked_reports
JOIN served_stations ON station_id = station AND tz IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY iata, hour_utc ORDER BY precedence) = 1
