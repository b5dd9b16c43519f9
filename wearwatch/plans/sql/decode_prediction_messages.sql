-- uses: predictions
SELECT * EXCLUDE (arrival) FROM predictions
