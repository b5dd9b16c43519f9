-- uses: lines
SELECT row_num, line_no, rul, prev_rul, run AS machine_group, machine_id FROM lines WHERE is_reset
