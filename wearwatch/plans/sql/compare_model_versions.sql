-- uses: model_inputs=readings_for_last_two, model_outputs
SELECT older.status AS old_status, newer.status AS new_status, count(*) AS readings,
    count(DISTINCT nullif(mid, '')) AS machines, avg(abs(newer.rul_pred - older.rul_pred)) AS mean_abs_change,
    count(*) FILTER (older.status_label <> newer.status_label) AS label_changes
FROM model_outputs AS older
JOIN model_outputs AS newer ON older.input_id = newer.input_id AND older.model_version < newer.model_version
JOIN readings ON older.input_id = arrival
GROUP BY old_status, new_status
