-- uses: lines
SELECT line_no, lag(line_no) OVER along_run AS prev_line_no, machine_id,
    (epoch(line_time) - epoch(lag(line_time) OVER along_run)) / 3600 AS elapsed_hours,
    lag(rul) OVER along_run - rul AS rul_drop
FROM lines WHERE rul IS NOT NULL AND line_time IS NOT NULL
WINDOW along_run AS (PARTITION BY run ORDER BY row_num) QUALIFY abs(elapsed_hours - rul_drop) > 0.1
