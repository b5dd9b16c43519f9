-- uses: readings
WITH pauses AS (
    SELECT *, record_ts > lag(record_ts) OVER (PARTITION BY mid ORDER BY arrival) + INTERVAL 60 MINUTE AS after_silence
    FROM readings WHERE mid <> ''
)
SELECT mid, min(record_ts) AS started_at, max(record_ts) AS ended_at, count(*) AS readings,
    min(seq_id) AS min_seq_id, max(seq_id) AS max_seq_id
FROM (SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY mid ORDER BY arrival) AS feed FROM pauses)
GROUP BY mid, feed
