-- The features of train and test flights. Fitted forecasts cannot be stated, so theirs are 0 where one exists.
-- uses: merged_sets, weather_code_flags, carrier_trailing_delay, airport_pagerank
-- uses: previous_flight_delay, forecast_days
SELECT
    merged.* EXCLUDE (hourly_present_weather_type, hourly_sky_conditions, station_id)
        REPLACE (coalesce(hourly_wind_gust_speed, 0) AS hourly_wind_gust_speed),
    weather_code_flags.* EXCLUDE (flight_key),
    EXISTS (SELECT 1 FROM calendar_events WHERE holiday = 'travel' AND ds = merged.flight_date)::INTEGER
        AS holiday_period,
    mean_carrier_delay,
    pagerank_score,
    prev_flight_delayed,
    lagged_airport_rates.* EXCLUDE (flight_key, flight_date, origin, dest),
    CASE WHEN origins.ds IS NOT NULL THEN 0::DOUBLE END AS origin_forecast_trend,
    CASE WHEN origins.ds IS NOT NULL THEN 0::DOUBLE END AS origin_forecast_pred,
    CASE WHEN dests.ds IS NOT NULL THEN 0::DOUBLE END AS dest_forecast_trend,
    CASE WHEN dests.ds IS NOT NULL THEN 0::DOUBLE END AS dest_forecast_pred
FROM merged_sets AS merged
JOIN weather_code_flags USING (flight_key)
JOIN carrier_trailing_delay USING (flight_key)
JOIN previous_flight_delay USING (flight_key)
JOIN lagged_airport_rates USING (flight_key)
JOIN airport_pagerank ON airport_pagerank.airport = merged.origin
LEFT JOIN forecast_days AS origins ON origins.airport = merged.origin AND origins.ds = merged.flight_date
LEFT JOIN forecast_days AS dests ON dests.airport = merged.dest AND dests.ds = merged.flight_date
