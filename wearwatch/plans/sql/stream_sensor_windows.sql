-- uses: reading_cells
SELECT mid, to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS window_start, sensor, count(*) AS value_count,
    min(sensor_value) AS min_value, max(sensor_value) AS max_value, avg(sensor_value) AS mean_value
FROM reading_cells
WHERE mid <> '' AND sensor_value IS NOT NULL AND abs(epoch_us(record_ts) - epoch_us(event_time)) <= 600000000
GROUP BY mid, window_start, sensor
