-- uses: line_cells, sensor_names
SELECT sensor, floor(hours_remaining_healthy / 24)::BIGINT AS days_left, count(*) AS value_count, count(DISTINCT run) AS runs,
    avg(sensor_value) AS mean_value, median(sensor_value) AS median_value, stddev_samp(sensor_value) AS std_value
FROM line_cells JOIN sensor_names USING (pos)
WHERE sensor_value IS NOT NULL AND hours_remaining_healthy IS NOT NULL GROUP BY sensor, days_left
