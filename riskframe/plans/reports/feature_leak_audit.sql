-- Every flight paired with every source of each feature, and counted by whether one left after its prediction time.
-- uses: departed_flights, split_flights, previous_flight_delay
WITH sources AS (
    SELECT 'prev_flight_delayed' AS feature, own.flight_key, left_utc
    FROM previous_flight_delay AS own
    JOIN departed_flights AS source ON source.flight_key = own.prev_flight_key
    UNION ALL
    SELECT 'mean_carrier_delay', own.flight_key, left_utc
    FROM split_flights AS own
    JOIN split_flights AS peer ON peer.split = own.split AND peer.op_carrier = own.op_carrier
        AND epoch(own.predict_utc) - epoch(peer.predict_utc) BETWEEN 1 AND 86400
    JOIN departed_flights AS source ON source.flight_key = peer.flight_key
    UNION ALL
    SELECT 'origin_percent_delayed', own.flight_key, left_utc
    FROM split_flights AS own
    JOIN departed_flights AS source
        ON source.origin = own.origin AND source.flight_date = nullif(own.flight_date, DATE '2021-01-01') - 2
    UNION ALL
    SELECT 'dest_percent_delayed', own.flight_key, left_utc
    FROM split_flights AS own
    JOIN departed_flights AS source
        ON source.dest = own.dest AND source.flight_date = nullif(own.flight_date, DATE '2021-01-01') - 2
),
audited AS (
    SELECT
        *,
        unnest(['prev_flight_delayed', 'mean_carrier_delay', 'origin_percent_delayed', 'dest_percent_delayed'])
            AS feature
    FROM split_flights
)
SELECT
    split,
    feature,
    count(*) AS flights,
    count(source_count) AS with_sources,
    count(*) FILTER (last_left >= predict_utc) AS leaking,
    count(*) FILTER (last_left >= predict_utc AND dep_del15 = 1) AS leaking_delayed,
    max(date_sub('minute', predict_utc, last_left)) FILTER (last_left >= predict_utc) AS max_lead_minutes
FROM audited
LEFT JOIN (
    SELECT feature, flight_key, count(*) AS source_count, max(left_utc) AS last_left FROM sources GROUP BY ALL
) USING (feature, flight_key)
GROUP BY ALL
