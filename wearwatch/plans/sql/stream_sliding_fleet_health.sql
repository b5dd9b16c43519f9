-- uses: predictions
SELECT to_timestamp((floor(epoch(record_ts) / 900) - quarters_back) * 900) AS window_start, count(*) AS messages,
    count(DISTINCT mid) AS machines, count(DISTINCT mid) FILTER (rul < 50) AS critical_machines,
    min(rul) FILTER (NOT isnan(rul)) AS min_rul
FROM (SELECT *, unnest(range(4)) AS quarters_back FROM predictions) GROUP BY window_start
