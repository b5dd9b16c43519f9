-- One row per reading and sensor.
-- uses: readings, sensor_names
SELECT * FROM (SELECT * EXCLUDE (sensors), unnest(range(1, 51)) AS pos, unnest(sensors) AS sensor_value FROM readings)
JOIN sensor_names USING (pos)
