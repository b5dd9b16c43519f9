-- uses: readings
WITH named AS (
    SELECT partition_id, msg_offset, mid,
        event_time < max(event_time) OVER (PARTITION BY partition_id, mid ORDER BY msg_offset) AS overtaken
    FROM readings WHERE mid <> ''
)
SELECT partition_id, count(*) AS messages, count(*) / (SELECT count(*) FROM sensor_messages) AS share,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, last_offset - first_offset + 1 - count(*) AS lost_offsets,
    count(DISTINCT mid) AS machines, count(*) FILTER (overtaken) AS out_of_order
FROM sensor_messages LEFT JOIN named USING (partition_id, msg_offset) GROUP BY partition_id
