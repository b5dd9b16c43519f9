-- uses: log_numbers, reading_cells
WITH limits AS (
    SELECT pos, min(number) AS low_limit, max(number) AS high_limit
    FROM (SELECT unnest(range(1, 51)) AS pos, unnest(sensors) AS number FROM log_numbers) GROUP BY pos
)
SELECT partition_id, msg_offset, sensor, mid, sensor_value, low_limit, high_limit
FROM reading_cells JOIN limits USING (pos) WHERE sensor_value NOT BETWEEN low_limit AND high_limit
