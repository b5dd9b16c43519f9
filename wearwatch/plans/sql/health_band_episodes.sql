-- uses: predictions
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY mid ORDER BY arrival)
        - row_number() OVER (PARTITION BY mid, status ORDER BY arrival) AS island
    FROM predictions
)
SELECT mid, row_number() OVER episodes AS episode_no, status, lag(status) OVER episodes AS previous_status,
    min(record_ts) AS started_at, lead(min(record_ts)) OVER episodes AS ended_at,
    count(*) AS messages, min(rul) FILTER (NOT isnan(rul)) AS min_rul
FROM islands GROUP BY mid, status, island WINDOW episodes AS (PARTITION BY mid ORDER BY min(arrival))
