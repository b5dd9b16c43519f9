-- uses: scored_readings
WITH batched AS (SELECT *, to_timestamp(floor(epoch(record_ts) / 5) * 5) AS batch_start FROM scored_readings)
SELECT batch_start, mid, ts_text, statuses.status_label, ruls.rul_pred
FROM batched AS statuses JOIN batched AS ruls USING (batch_start, mid, ts_text)
