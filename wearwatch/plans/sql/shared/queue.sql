-- The maintenance queue as displayed.
-- uses: ranked_fleet
SELECT mid, queue_rank, 'Machine ' || mid AS machine_name, rul, status, coalesce(nullif(ts_text, ''), 'Unknown') AS last_update
FROM ranked_fleet
