-- uses: reading_cells
SELECT mid, sensor, count(*) AS readings, count(*) - count(sensor_value) AS missing_count,
    missing_count / count(*) AS missing_share, max(record_ts) FILTER (sensor_value IS NOT NULL) AS last_value_at,
    arg_max(sensor_value IS NULL, arrival) AS still_missing
FROM reading_cells WHERE mid <> '' GROUP BY mid, sensor HAVING missing_count > 0
