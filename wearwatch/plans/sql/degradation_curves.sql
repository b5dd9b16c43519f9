-- uses: lines
SELECT row_num - 1 AS row_pos, machine_id,
    coalesce(if(abs(exact) % 0.02 = 0.005, trunc(exact, 2), round(exact, 2))::VARCHAR::DOUBLE, hours_remaining_healthy) AS rul
FROM (SELECT *, try_cast(hours_remaining_healthy::VARCHAR AS DECIMAL(38, 20)) AS exact FROM lines)
