-- uses: predictions
WITH holds AS (
    SELECT mid, status, make_timestamp(epoch_us(record_ts)) AS since, make_timestamp(epoch_us(
        coalesce(lead(record_ts) OVER (PARTITION BY mid ORDER BY arrival), max(record_ts) OVER ())
    )) AS until
    FROM predictions
), weeks AS (
    SELECT *, (epoch_us(least(until, monday + INTERVAL 7 DAY)) - epoch_us(greatest(since, monday))) / 3600e6 AS hours
    FROM (SELECT *, unnest(generate_series(date_trunc('week', since), until, INTERVAL 7 DAY)) AS monday FROM holds)
)
SELECT mid, monday::DATE AS week_start, sum(if(status = 'critical', hours, 0)) AS critical_hours,
    sum(if(status = 'warning', hours, 0)) AS warning_hours, sum(if(status = 'normal', hours, 0)) AS normal_hours
FROM weeks WHERE hours > 0 GROUP BY mid, monday
