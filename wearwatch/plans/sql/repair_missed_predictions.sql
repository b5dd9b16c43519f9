-- uses: predictions, scored_readings
WITH entries AS (
    SELECT 'received' AS origin, partition_id, msg_offset, record_ts, mid, ts_text, rul, original_status FROM predictions
    UNION ALL
    SELECT 'repaired', partition_id, msg_offset, record_ts, mid, ts_text, rul_pred, status_label
    FROM scored_readings ANTI JOIN predictions USING (mid, ts_text)
    WHERE mid <> '' QUALIFY row_number() OVER (PARTITION BY mid, ts_text ORDER BY arrival) = 1)
SELECT *, CASE WHEN rul < 50 THEN 'critical' WHEN rul < 100 THEN 'warning' ELSE 'normal' END AS status,
    row_number() OVER (PARTITION BY mid ORDER BY record_ts DESC, origin, partition_id DESC, msg_offset DESC) = 1 AS is_current
FROM entries
