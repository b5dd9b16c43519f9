-- uses: lines
SELECT line_no, ts_text, {sensor_columns}, hours_remaining_healthy, machine_id, machine_failure_in_24hrs FROM lines
