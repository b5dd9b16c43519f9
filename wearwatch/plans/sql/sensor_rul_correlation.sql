-- uses: line_cells, sensor_names
SELECT sensor, count(sensor_value) AS line_count,
    CASE WHEN min(sensor_value) < max(sensor_value) AND min(hours_remaining_healthy) < max(hours_remaining_healthy)
        THEN corr(sensor_value, hours_remaining_healthy) END AS correlation
FROM sensor_names LEFT JOIN (FROM line_cells WHERE complete) USING (pos) GROUP BY sensor
