-- Each machine's last prediction.
-- uses: predictions
SELECT *, min(arrival) OVER machine AS first_arrival, min(record_ts) OVER machine AS first_seen,
    count(*) OVER machine AS messages
FROM predictions WINDOW machine AS (PARTITION BY mid) QUALIFY arrival = max(arrival) OVER machine
