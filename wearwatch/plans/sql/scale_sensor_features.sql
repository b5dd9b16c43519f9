-- uses: line_cells
WITH spreads AS (
    SELECT pos, stddev_samp(sensor_value) AS spread, min(sensor_value) < max(sensor_value) AS varies
    FROM line_cells WHERE complete GROUP BY pos
)
SELECT line_no, {sensor_columns}
FROM (
    SELECT line_no, list(if(varies, sensor_value / spread, 0) ORDER BY pos) AS sensors
    FROM line_cells JOIN spreads USING (pos) WHERE complete GROUP BY line_no
)
