-- uses: scored_lines
SELECT machine_id, count(*) AS scored_lines,
    arg_min(hours_remaining_healthy, row_num) FILTER (rul_pred < 100) AS warning_lead_hours,
    arg_min(hours_remaining_healthy, row_num) FILTER (rul_pred < 50) AS critical_lead_hours,
    arg_min(hours_remaining_healthy, row_num) FILTER (status_label = 'broken') AS broken_lead_hours,
    count(*) FILTER (rul_pred >= 50 AND previous < 50) AS relapses
FROM (SELECT *, lag(rul_pred) OVER (PARTITION BY run ORDER BY row_num) AS previous FROM scored_lines)
GROUP BY machine_id
