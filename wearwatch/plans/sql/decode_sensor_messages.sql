-- uses: readings
SELECT partition_id, msg_offset, record_ts, mid, ts_text, event_time, seq_id, {sensor_columns} FROM readings
