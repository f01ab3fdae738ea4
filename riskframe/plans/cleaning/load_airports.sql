-- The airport lookup with missing markers as nulls and only real zone names.
SELECT
    airport_id,
    nullif(nullif(name, '\N'), '') AS name,
    nullif(nullif(city, '\N'), '') AS city,
    nullif(nullif(country, '\N'), '') AS country,
    nullif(nullif(iata, '\N'), '') AS iata,
    nullif(nullif(icao, '\N'), '') AS icao,
    airport_latitude,
    airport_longitude,
    airport_elevation,
    nullif(nullif(timezone, '\N'), '') AS timezone,
    nullif(nullif(daylight_savings_time, '\N'), '') AS daylight_savings_time,
    CASE
        WHEN iata = 'BIH' THEN 'America/Los_Angeles'
        WHEN tz_timezone IN (
            -- DuckDB also lists abbreviations and SystemV zones that are not IANA names.
            SELECT zones.name FROM pg_timezone_names() AS zones
            WHERE zones.name NOT LIKE 'SystemV/%'
                AND zones.name SIMILAR TO '..|.{4,}|CET|EET|EST|GMT|HST|MET|MST|PRC|ROC|ROK|UCT|UTC|WET'
        ) THEN tz_timezone
    END AS tz_timezone,
    nullif(nullif(type, '\N'), '') AS type,
    nullif(nullif(source, '\N'), '') AS source
FROM airports
