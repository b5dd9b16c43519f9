-- uses: alerts, reading_cells, line_cells
WITH healthy AS (
    SELECT pos, avg(sensor_value) AS mean, stddev_samp(sensor_value) AS spread
    FROM line_cells WHERE complete AND hours_remaining_healthy >= 100 GROUP BY pos HAVING min(sensor_value) < max(sensor_value)
), matches AS (
    SELECT alert_no, max(arrival) AS arrival
    FROM alerts JOIN readings ON alerts.mid = readings.mid AND readings.record_ts <= alerts.record_ts GROUP BY alerts.mid, alert_no
), deviations AS (
    SELECT *, (sensor_value - mean) / spread AS z_score FROM matches JOIN reading_cells USING (arrival) JOIN healthy USING (pos)
)
SELECT mid, alert_no, row_number() OVER (PARTITION BY mid, alert_no ORDER BY abs(z_score) DESC, sensor)::INTEGER AS deviation_rank,
    record_ts AS reading_at, sensor, sensor_value, z_score
FROM deviations QUALIFY deviation_rank <= 3
