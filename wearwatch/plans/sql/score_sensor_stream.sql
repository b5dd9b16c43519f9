-- uses: scored_readings
SELECT mid, ts_text, status_label, rul_pred FROM scored_readings
