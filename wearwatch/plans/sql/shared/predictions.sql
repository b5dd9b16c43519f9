-- The accepted predictions.
-- uses: prediction_objects
SELECT partition_id, msg_offset, record_ts,
    row_number() OVER (ORDER BY record_ts, partition_id, msg_offset) AS arrival,
    body ->> 'MID' AS mid, body ->> 'timestamp' AS ts_text,
    CASE WHEN regexp_full_match(ts_text, ' *\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d *') AND trim(ts_text, ' ') >= '0001'
        THEN try_cast(trim(ts_text, ' ') || '+00' AS TIMESTAMPTZ) END AS event_time,
    rul, coalesce(body ->> 'status_label', 'normal') AS original_status,
    CASE WHEN rul < 50 THEN 'critical' WHEN rul < 100 THEN 'warning' ELSE 'normal' END AS status
FROM prediction_objects WHERE (body ->> 'MID') <> '' AND rul IS NOT NULL
