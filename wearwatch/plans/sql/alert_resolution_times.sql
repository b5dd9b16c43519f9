-- uses: alerts
SELECT alerts.mid, alert_no, alerts.record_ts AS raised_at, min(later.record_ts) AS resolved_at,
    (epoch_us(resolved_at) - epoch_us(raised_at)) / 3600e6 AS hours_to_resolve
FROM alerts
JOIN predictions AS raising USING (partition_id, msg_offset)
LEFT JOIN (FROM predictions WHERE rul >= 100 AND NOT isnan(rul)) AS later
    ON later.mid = alerts.mid AND later.arrival > raising.arrival
GROUP BY alerts.mid, alert_no, raised_at
