-- uses: predictions
WITH series AS (
    SELECT mid, arg_max(rul, arrival) AS rul, max(event_time) OVER (PARTITION BY mid) AS latest_time,
        (epoch(event_time) - epoch(latest_time)) / 3600 AS hour
    FROM predictions WHERE event_time IS NOT NULL AND isfinite(rul) GROUP BY mid, event_time
)
SELECT mid, latest_time, count(*) AS points, if(min(rul) = max(rul), 0, regr_slope(rul, hour)) AS slope,
    if(min(rul) = max(rul), min(rul), regr_intercept(rul, hour)) AS fitted_rul,
    CASE WHEN fitted_rul < 50 THEN 0 WHEN slope < 0 THEN (50 - fitted_rul) / slope END AS hours_to_critical
FROM series WHERE hour >= -72 GROUP BY mid, latest_time HAVING count(*) >= 5
