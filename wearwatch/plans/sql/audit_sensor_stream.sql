-- uses: sensor_objects
SELECT partition_id, msg_offset, record_ts, try(decode(msg_key)) AS msg_key, body IS NOT NULL AS readable, body ->> 'MID' AS mid,
    CASE WHEN json_type(body, 'seq_id') IN ('BIGINT', 'UBIGINT') THEN try_cast(body ->> 'seq_id' AS BIGINT) END AS seq_id
FROM sensor_objects
