-- uses: fleet
SELECT count(*) AS total, count(*) FILTER (status = 'critical') AS critical, count(*) FILTER (status = 'warning') AS warning,
    count(*) FILTER (status = 'normal') AS normal, coalesce(sum(messages), 0)::BIGINT AS messages,
    coalesce(strftime(make_timestamp(epoch_us(max(record_ts))), '%H:%M:%S'), 'Never') AS last_update
FROM fleet
