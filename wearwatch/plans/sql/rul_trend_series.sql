-- uses: fleet
WITH recent AS (FROM predictions ORDER BY arrival DESC LIMIT 100),
series AS (SELECT mid, row_number() OVER (ORDER BY min(arrival))::INTEGER AS series_no FROM recent GROUP BY mid)
SELECT series_no, row_number() OVER (PARTITION BY mid ORDER BY recent.arrival)::INTEGER AS point_no,
    mid, recent.record_ts, recent.rul, fleet.status AS current_status
FROM recent JOIN series USING (mid) JOIN fleet USING (mid) WHERE series_no <= 10 AND (SELECT count(*) FROM recent) >= 5
