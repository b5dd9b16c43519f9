-- uses: line_cells, sensor_names
WITH correlations AS (
    SELECT a.pos AS pos_a, b.pos AS pos_b, corr(a.sensor_value, b.sensor_value) AS correlation
    FROM line_cells AS a JOIN line_cells AS b ON a.line_no = b.line_no AND a.pos < b.pos
    WHERE a.complete GROUP BY pos_a, pos_b
    HAVING min(a.sensor_value) < max(a.sensor_value) AND min(b.sensor_value) < max(b.sensor_value)
)
SELECT a.sensor AS sensor_a, b.sensor AS sensor_b, correlation
FROM sensor_names AS a JOIN sensor_names AS b ON a.pos < b.pos LEFT JOIN correlations ON a.pos = pos_a AND b.pos = pos_b
