-- uses: replayed
SELECT motor_id AS msg_key, motor_id AS mid, line_no AS seq_id, coalesce(ts_text, '') AS ts_text, {sensor_columns} FROM replayed
