-- Once all flights have arrived, the stream's counts are the batch job's.
-- uses: daily_airport_counts
SELECT * FROM daily_airport_counts
