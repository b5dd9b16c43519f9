-- uses: sensor_objects
SELECT partition_id, msg_offset, record_ts,
    CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty' WHEN body IS NULL THEN 'malformed'
        WHEN (body ->> 'MID') IS NULL THEN 'no_machine' ELSE 'no_timestamp' END AS outcome,
    coalesce(octet_length(payload), 0) AS payload_bytes
FROM sensor_objects WHERE (body ->> 'MID') IS NULL OR (body ->> 'timestamp') IS NULL
