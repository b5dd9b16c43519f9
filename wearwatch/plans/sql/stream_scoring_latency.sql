-- uses: readings, predictions
SELECT reading.partition_id, reading.msg_offset, reading.mid, reading.record_ts, min(answer.record_ts) AS answered_at,
    (epoch_us(answered_at) - epoch_us(reading.record_ts)) // 1000 AS latency_ms
FROM readings AS reading LEFT JOIN predictions AS answer
    ON reading.mid = answer.mid AND reading.ts_text = answer.ts_text
    AND answer.record_ts BETWEEN reading.record_ts AND reading.record_ts + INTERVAL 10 MINUTE
GROUP BY reading.partition_id, reading.msg_offset, reading.mid, reading.record_ts
