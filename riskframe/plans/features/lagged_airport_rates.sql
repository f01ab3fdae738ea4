-- Each flight with its origin's and destination's figures of two days before.
-- uses: daily_airport_counts
SELECT
    flight_key,
    flown.flight_date,
    origin,
    dest,
    origins.departures AS origin_flight_per_day,
    origins.delayed_departures AS origin_delays_per_day,
    dests.inbound AS dest_flight_per_day,
    dests.delayed_inbound AS dest_delays_per_day,
    origins.delayed_departures / origins.departures AS origin_percent_delayed,
    dests.delayed_inbound / dests.inbound AS dest_percent_delayed
FROM (SELECT *, nullif(flight_date, DATE '2021-01-01') - 2 AS lagged_date FROM flown_flights) AS flown
LEFT JOIN daily_airport_counts AS origins
    ON origins.airport = origin AND origins.flight_date = lagged_date AND origins.departures > 0
LEFT JOIN daily_airport_counts AS dests
    ON dests.airport = dest AND dests.flight_date = lagged_date AND dests.inbound > 0
