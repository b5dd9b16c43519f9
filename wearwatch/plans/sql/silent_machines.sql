-- uses: readings, fleet
WITH machines AS (
    SELECT mid, last_reading_at, record_ts AS last_prediction_at, status, (
        SELECT max(record_ts) - INTERVAL 24 HOUR
        FROM (SELECT record_ts FROM sensor_messages UNION ALL SELECT record_ts FROM prediction_messages)
    ) AS recent_from
    FROM (SELECT mid, max(record_ts) AS last_reading_at FROM readings WHERE mid <> '' GROUP BY mid) FULL JOIN fleet USING (mid)
)
SELECT * EXCLUDE (recent_from), if(last_reading_at >= recent_from, 'not_scored', 'no_readings') AS cause
FROM machines WHERE last_prediction_at IS NULL OR last_prediction_at < recent_from
