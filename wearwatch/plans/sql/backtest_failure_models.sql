-- The area under the ROC curve follows from the mean rank of the failing lines.
-- uses: model_inputs=lines_for_all_versions, scored_lines
WITH ranked AS (
    SELECT model_version, failing, failure_prob > 0.5 AS flagged, (rank() OVER scores + count(*) OVER scores) / 2 AS mid_rank
    FROM scored_lines WINDOW scores AS (PARTITION BY model_version ORDER BY failure_prob)
)
SELECT model_version,
    count(*) FILTER (flagged AND failing) AS true_pos, count(*) FILTER (flagged AND NOT failing) AS false_pos,
    count(*) FILTER (NOT flagged AND failing) AS false_neg, count(*) FILTER (NOT flagged AND NOT failing) AS true_neg,
    avg((flagged = failing)::DOUBLE) AS accuracy,
    true_pos / nullif(true_pos + false_pos, 0) AS failure_precision, true_pos / nullif(true_pos + false_neg, 0) AS failure_recall,
    (avg(mid_rank) FILTER (failing) - (true_pos + false_neg + 1) / 2) / nullif(false_pos + true_neg, 0) AS roc_auc
FROM model_versions LEFT JOIN ranked USING (model_version) GROUP BY model_version
