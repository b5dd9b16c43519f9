-- uses: line_cells, sensor_names
WITH deviations AS (SELECT pos, sensor_value - favg(sensor_value) OVER (PARTITION BY pos) AS deviation FROM line_cells)
SELECT sensor, count(deviation) AS value_count,
    CASE WHEN min(deviation) < max(deviation) THEN avg(deviation ** 3) / avg(deviation ** 2) ** 1.5 END AS skew,
    coalesce(skew > 1, false) AS skewed
FROM sensor_names LEFT JOIN deviations USING (pos) GROUP BY sensor
