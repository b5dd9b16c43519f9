-- uses: lines
SELECT line_no, machine_id, side, run_side FROM lines WHERE complete
