-- The decoded readings.
-- uses: sensor_objects
SELECT partition_id, msg_offset, record_ts,
    row_number() OVER (ORDER BY record_ts, partition_id, msg_offset) AS arrival,
    trim(body ->> 'MID', ' ') AS mid, trim(body ->> 'timestamp', ' ') AS ts_text,
    CASE WHEN regexp_full_match(ts_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d') AND ts_text >= '0001'
        THEN try_cast(ts_text || '+00' AS TIMESTAMPTZ) END AS event_time,
    CASE WHEN json_type(body, 'seq_id') IN ('BIGINT', 'UBIGINT') THEN try_cast(body ->> 'seq_id' AS BIGINT) END AS seq_id,
    list_transform(
        json_extract(body, [printf('sensor_%02d', channel) FOR channel IN range(51) IF channel <> 15]),
        lambda cell: CASE WHEN json_type(cell) IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(try_cast(cell AS DOUBLE))
            THEN try_cast(cell AS DOUBLE) END) AS sensors
FROM sensor_objects WHERE (body ->> 'MID') IS NOT NULL AND (body ->> 'timestamp') IS NOT NULL
