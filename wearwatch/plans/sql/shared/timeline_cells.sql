-- The cells of each machine's first reading for every event time.
-- uses: reading_cells
SELECT mid, event_time, sensor, sensor_value FROM reading_cells WHERE mid <> '' AND event_time IS NOT NULL
QUALIFY arrival = min(arrival) OVER (PARTITION BY mid, event_time)
