-- uses: predictions
SELECT partition_id, msg_offset, mid, rul, list_reduce(so_far, lambda level, next: level + (next - level) / 5) AS smoothed,
    CASE WHEN smoothed < 50 THEN 'critical' WHEN smoothed < 100 THEN 'warning' ELSE 'normal' END AS smoothed_status
FROM (SELECT *, list(rul) OVER (PARTITION BY mid ORDER BY arrival) AS so_far FROM predictions WHERE isfinite(rul))
