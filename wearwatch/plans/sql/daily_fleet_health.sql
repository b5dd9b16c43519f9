-- uses: predictions
WITH dated AS (SELECT *, make_timestamp(epoch_us(record_ts))::DATE AS arrival_day FROM predictions),
calendar AS (SELECT unnest(generate_series(min(arrival_day), max(arrival_day), INTERVAL 1 DAY))::DATE AS snapshot_day FROM dated),
standings AS (
    SELECT snapshot_day, arg_max(status, arrival) AS status, max(arrival_day) = snapshot_day AS reported
    FROM calendar JOIN dated ON arrival_day <= snapshot_day GROUP BY snapshot_day, mid
)
SELECT snapshot_day, count(*) AS total, count(*) FILTER (status = 'critical') AS critical,
    count(*) FILTER (status = 'warning') AS warning, count(*) FILTER (status = 'normal') AS normal,
    count(*) FILTER (reported) AS reporting
FROM standings GROUP BY snapshot_day
