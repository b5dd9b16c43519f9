-- uses: lines
SELECT line_no, row_number() OVER (ORDER BY md5('cap:' || line_no), line_no) AS pick_rank,
    hours_remaining_healthy, machine_failure_in_24hrs
FROM lines WHERE complete QUALIFY pick_rank <= 100000
