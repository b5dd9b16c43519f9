-- uses: lines
SELECT {sensor_columns}, hours_remaining_healthy, machine_failure_in_24hrs FROM lines WHERE complete
