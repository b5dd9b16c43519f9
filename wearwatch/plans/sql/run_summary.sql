-- uses: lines
SELECT machine_id, count(*) AS line_count, count(*) FILTER (complete) AS complete_lines,
    count(*) FILTER (machine_failure_in_24hrs = 1) AS failing_lines, min(line_time) AS started_at, max(line_time) AS ended_at,
    arg_min(hours_remaining_healthy, row_num) AS first_rul, arg_max(hours_remaining_healthy, row_num) AS last_rul,
    failing_lines > 0 AS neared_failure
FROM lines GROUP BY machine_id
