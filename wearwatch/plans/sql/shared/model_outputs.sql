-- Both forests applied to `model_inputs` (input_id, model_version, sensors), one tree level at a time.
WITH RECURSIVE features AS MATERIALIZED (
    SELECT input_id, model_version, sensor_pos, if(divisor = 0, 0, coalesce(sensor_value, 0) / divisor) AS scaled
    FROM (
        SELECT input_id, model_version, unnest(range(50)) AS sensor_pos, unnest(sensors) AS sensor_value,
            unnest(sensor_std) AS divisor
        FROM model_inputs JOIN model_versions USING (model_version)
    )
), tree_nodes AS MATERIALIZED (
    SELECT tree_id, forest, unnest(range(len(nodes))) AS node_pos, unnest(nodes, recursive := true) FROM model_trees
), paths AS (
    SELECT input_id, model_version, tree_id, 0 AS node_pos FROM model_inputs JOIN model_trees USING (model_version)
    UNION ALL
    SELECT input_id, model_version, tree_id, if(scaled <= threshold, left_pos, right_pos)
    FROM paths JOIN tree_nodes USING (tree_id, node_pos) LEFT JOIN features USING (input_id, model_version, sensor_pos)
    WHERE sensor_pos <> -1
)
SELECT input_id, model_version,
    favg(node_value) FILTER (forest = 'rul') AS rul_pred, favg(node_value) FILTER (forest = 'failure') AS failure_prob,
    if(failure_prob > 0.5, 'broken', 'normal') AS status_label,
    CASE WHEN rul_pred < 50 THEN 'critical' WHEN rul_pred < 100 THEN 'warning' ELSE 'normal' END AS status
FROM paths JOIN tree_nodes USING (tree_id, node_pos) WHERE sensor_pos = -1 GROUP BY input_id, model_version
