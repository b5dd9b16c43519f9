-- uses: model_inputs=lines_for_all_versions, scored_lines
WITH errors AS (
    SELECT model_version, hours_remaining_healthy AS truth, rul_pred - truth AS error,
        unnest(['all', CASE WHEN truth < 50 THEN 'critical' WHEN truth < 100 THEN 'warning' ELSE 'normal' END]) AS true_band
    FROM scored_lines
)
SELECT model_version, true_band, count(*) AS line_count, avg(error) AS bias, avg(abs(error)) AS mae,
    sqrt(avg(error ** 2)) AS rmse, CASE WHEN min(truth) < max(truth) THEN 1 - avg(error ** 2) / var_pop(truth) END AS r2
FROM errors GROUP BY model_version, true_band
