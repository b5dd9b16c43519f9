-- uses: predictions
SELECT (SELECT count(*) FROM prediction_messages) AS received, count(*) AS accepted,
    (SELECT count(*) FROM prediction_messages) - count(*) AS rejected, max(record_ts) AS last_update
FROM predictions
