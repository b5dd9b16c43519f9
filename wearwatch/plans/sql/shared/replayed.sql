-- One row per valid start request and log line in its range.
-- uses: log_numbers
SELECT row_number() OVER (ORDER BY request_id, line_no) AS arrival, motor_id, line_no, ts_text, sensors
FROM (SELECT DISTINCT * FROM replay_requests WHERE cmd = 'start' AND motor_id <> '')
JOIN log_numbers ON line_no BETWEEN start_line AND end_line
