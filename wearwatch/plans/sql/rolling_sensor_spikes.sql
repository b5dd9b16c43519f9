-- uses: timeline_cells
SELECT mid, event_time, sensor, sensor_value, avg(sensor_value) OVER baseline AS baseline_mean,
    (sensor_value - baseline_mean) / stddev_samp(sensor_value) OVER baseline AS z_score
FROM timeline_cells
WINDOW baseline AS (PARTITION BY mid, sensor ORDER BY event_time ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
QUALIFY count(sensor_value) OVER baseline >= 10 AND min(sensor_value) OVER baseline < max(sensor_value) OVER baseline
    AND abs(z_score) > 5
