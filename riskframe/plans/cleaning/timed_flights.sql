-- Flown flights with their zones and, in `utc`, their departure, arrival, prediction time and next-day arrival.
-- DuckDB reads a repeated local hour as its second occurrence, so the first is tried by way of an earlier hour.
-- uses: flown_flights, airport_stations
WITH local_times AS (
    SELECT
        flown_flights.*,
        origins.tz_timezone AS origin_tz,
        dests.tz_timezone AS dest_tz,
        CASE WHEN crs_dep_time BETWEEN 0 AND 2359 THEN flight_date + to_hours(crs_dep_time // 100) END AS departure,
        CASE WHEN crs_arr_time BETWEEN 0 AND 2359 THEN flight_date + to_hours(crs_arr_time // 100) END AS arrival
    FROM flown_flights
    LEFT JOIN airport_stations AS origins ON origins.iata = origin AND origins.is_primary
    LEFT JOIN airport_stations AS dests ON dests.iata = dest AND dests.is_primary
)
SELECT
    *,
    list_transform(
        [
            {'tz': origin_tz, 'clock': departure},
            {'tz': dest_tz, 'clock': arrival},
            {'tz': origin_tz, 'clock': departure - INTERVAL 2 HOUR},
            {'tz': dest_tz, 'clock': arrival + INTERVAL 24 HOUR}
        ],
        lambda t: timezone('UTC', CASE
            WHEN timezone(t.tz, timezone(t.tz, t.clock - INTERVAL 3 HOUR) + INTERVAL 3 HOUR) = t.clock
                THEN timezone(t.tz, t.clock - INTERVAL 3 HOUR) + INTERVAL 3 HOUR
            ELSE timezone(t.tz, t.clock)
        END)
    ) AS utc
FROM local_times
