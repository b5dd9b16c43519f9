-- uses: timeline_cells
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY mid, sensor ORDER BY event_time)
        - row_number() OVER (PARTITION BY mid, sensor, sensor_value ORDER BY event_time) AS island
    FROM timeline_cells
)
SELECT mid, sensor, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS readings, sensor_value
FROM islands WHERE sensor_value IS NOT NULL GROUP BY mid, sensor, sensor_value, island HAVING count(*) >= 8
