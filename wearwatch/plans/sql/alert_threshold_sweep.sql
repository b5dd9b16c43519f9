-- uses: scored_lines
WITH counts AS (
    SELECT hours::INTEGER AS threshold_hours, count(rul_pred) AS flagged, count(*) FILTER (failing) AS caught,
        (SELECT count(*) FROM scored_lines WHERE failing) AS failures
    FROM range(10, 151, 10) AS thresholds(hours) LEFT JOIN scored_lines ON rul_pred < hours GROUP BY hours
)
SELECT threshold_hours, flagged, caught, flagged - caught AS false_alarms, failures - caught AS missed,
    caught / nullif(flagged, 0) AS alert_precision, caught / nullif(failures, 0) AS alert_recall
FROM counts
