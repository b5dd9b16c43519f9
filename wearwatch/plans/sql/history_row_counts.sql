-- uses: lines
SELECT count(*) AS line_count, count(*) FILTER (is_reset) AS resets, count(DISTINCT run) AS runs,
    count(*) FILTER (machine_failure_in_24hrs = 1) AS failing_lines,
    count(*) FILTER (complete) AS complete_lines, count(*) FILTER (NOT complete) AS dropped_lines,
    count(*) FILTER (complete AND side = 'train') AS train_rows, count(*) FILTER (complete AND side = 'test') AS test_rows
FROM lines
