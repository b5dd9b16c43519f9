-- Each replayed machine's last prediction.
-- uses: model_inputs=replayed_for_newest, model_outputs
SELECT mid, first_arrival, messages, seq_id, rul_pred AS rul, status, status_label
FROM (
    SELECT trim(motor_id, ' ') AS mid, min(arrival) AS first_arrival, max(arrival) AS input_id,
        arg_max(line_no, arrival) AS seq_id, count(*) AS messages
    FROM replayed GROUP BY mid HAVING mid <> ''
) JOIN model_outputs USING (input_id)
