-- Model inputs: readings with gaps as they are, and under the negated id with the log's means filled in.
-- uses: reading_cells, line_cells
WITH means AS (SELECT pos, avg(sensor_value) AS mean FROM line_cells WHERE complete GROUP BY pos)
SELECT unnest([arrival, -arrival]) AS input_id, (SELECT max(model_version) FROM model_versions) AS model_version,
    unnest([list(sensor_value ORDER BY pos), list(coalesce(sensor_value, mean) ORDER BY pos)]) AS sensors
FROM reading_cells LEFT JOIN means USING (pos) GROUP BY arrival HAVING count(sensor_value) < 50
