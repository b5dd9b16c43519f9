-- uses: sensor_objects, prediction_objects
WITH messages AS (
    SELECT 'sensors' AS topic, record_ts, payload, body,
        CASE WHEN (body ->> 'MID') IS NULL THEN 'no_machine' WHEN (body ->> 'timestamp') IS NULL THEN 'no_timestamp' END AS lack
    FROM sensor_objects
    UNION ALL
    SELECT 'predictions', record_ts, payload, body,
        CASE WHEN coalesce(body ->> 'MID', '') = '' THEN 'no_machine' WHEN rul IS NULL THEN 'no_rul' END
    FROM prediction_objects
)
SELECT topic, make_timestamp(epoch_us(record_ts))::DATE AS arrival_day,
    CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty' WHEN body IS NULL THEN 'malformed'
        ELSE coalesce(lack, 'accepted') END AS outcome,
    count(*) AS messages, count(*) / sum(count(*)) OVER (PARTITION BY topic, arrival_day) AS share
FROM messages GROUP BY topic, arrival_day, outcome
