-- uses: scored_readings
SELECT mid, rul_pred AS rul, status, status_label AS original_status, ts_text, record_ts AS last_seen,
    count(*) OVER machine AS readings, count(*) FILTER (status_label = 'broken') OVER machine AS broken_readings
FROM scored_readings WHERE mid <> '' WINDOW machine AS (PARTITION BY mid) QUALIFY arrival = max(arrival) OVER machine
