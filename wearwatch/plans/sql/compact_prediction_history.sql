-- uses: predictions
WITH dated AS (
    SELECT *, timezone('UTC', record_ts)::DATE AS arrival_day, CASE WHEN isfinite(rul) THEN rul END AS finite FROM predictions),
tiered AS (
    SELECT *, CASE WHEN max(arrival_day) OVER () - arrival_day <= 7 OR arrival > count(*) OVER () - 1000 THEN 'detail' ELSE 'daily' END AS tier FROM dated)
SELECT arg_max(partition_id, arrival) AS partition_id, arg_max(msg_offset, arrival) AS msg_offset, tier, mid, arrival_day,
    max(record_ts) AS record_ts, arg_max(rul, arrival) AS rul, count(*) AS messages, count(*) FILTER (status = 'critical') AS critical_messages,
    min(finite) AS min_rul, avg(finite) AS mean_rul, max(finite) AS max_rul
FROM tiered GROUP BY tier, mid, arrival_day, CASE WHEN tier = 'detail' THEN arrival END
