SELECT request_id, motor_id,
    CASE WHEN cmd = 'stop' THEN 'stop' WHEN cmd IS DISTINCT FROM 'start' THEN 'unknown_command'
        WHEN coalesce(motor_id, '') = '' THEN 'no_machine' WHEN start_line IS NULL OR end_line IS NULL THEN 'no_range'
        WHEN start_line > end_line THEN 'backward_range' WHEN count(line_no) = 0 THEN 'no_lines'
        ELSE 'sent' END AS outcome,
    count(line_no) AS lines_sent, min(line_no) AS first_line, max(line_no) AS last_line
FROM (SELECT DISTINCT * FROM replay_requests)
LEFT JOIN sensor_history ON cmd = 'start' AND motor_id <> '' AND line_no BETWEEN start_line AND end_line
GROUP BY request_id, motor_id, cmd, start_line, end_line
