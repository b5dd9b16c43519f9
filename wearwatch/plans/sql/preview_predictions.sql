-- uses: scored_lines
SELECT line_no, row_number() OVER (ORDER BY line_no)::INTEGER AS preview_rank,
    hours_remaining_healthy, machine_failure_in_24hrs, rul_pred, status_label
FROM scored_lines WHERE side = 'test' QUALIFY preview_rank <= 5
