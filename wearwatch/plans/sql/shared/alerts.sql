-- Critical predictions whose machine has not been critical since it was last normal.
-- uses: predictions
SELECT mid, row_number() OVER (PARTITION BY mid ORDER BY arrival) AS alert_no, partition_id, msg_offset, record_ts, rul
FROM (
    SELECT * FROM predictions WHERE status <> 'warning' AND NOT isnan(rul)
    QUALIFY status = 'critical' AND lag(status, 1, 'normal') OVER (PARTITION BY mid ORDER BY arrival) = 'normal'
)
