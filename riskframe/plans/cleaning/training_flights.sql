-- The clean flights of the train set.
-- uses: split_flights
SELECT * FROM split_flights WHERE split = 'train'
