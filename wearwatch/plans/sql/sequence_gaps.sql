-- uses: readings
SELECT mid, lag(seq_id) OVER (PARTITION BY mid ORDER BY seq_id) + 1 AS first_missing, seq_id - 1 AS last_missing,
    seq_id - first_missing AS missing_count
FROM (SELECT DISTINCT mid, seq_id FROM readings WHERE mid <> '' AND seq_id IS NOT NULL) QUALIFY missing_count > 0
