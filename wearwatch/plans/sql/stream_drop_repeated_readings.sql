-- uses: readings
SELECT partition_id, msg_offset, record_ts, mid, ts_text, seq_id FROM readings
QUALIFY coalesce(record_ts > lag(record_ts) OVER (PARTITION BY mid, ts_text, seq_id ORDER BY arrival) + INTERVAL 24 HOUR, true)
