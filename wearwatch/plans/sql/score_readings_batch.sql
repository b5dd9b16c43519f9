-- uses: scored_readings
SELECT partition_id, msg_offset, mid, ts_text, rul_pred, failure_prob, status_label FROM scored_readings
