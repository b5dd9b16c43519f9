-- One row per log line and sensor, with the rounded value.
-- uses: lines
SELECT * EXCLUDE (sensors), unnest(range(1, 51)) AS pos, unnest(sensors) AS sensor_value FROM lines
