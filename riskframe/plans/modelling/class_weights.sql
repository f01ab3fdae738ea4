-- Each training flight weighted by the share of the other class.
-- uses: training_flights
SELECT flight_key, dep_del15, abs(dep_del15 - avg(dep_del15) OVER ()) AS weight FROM training_flights
