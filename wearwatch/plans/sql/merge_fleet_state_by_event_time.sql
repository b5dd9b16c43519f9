-- uses: predictions
SELECT mid, event_time, record_ts, rul, status, original_status FROM predictions WHERE event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY mid ORDER BY event_time DESC, arrival DESC) = 1
