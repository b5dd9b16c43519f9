-- uses: fleet
SELECT mid, rul, status, original_status, ts_text, first_seen, record_ts AS last_seen, messages FROM fleet
