-- uses: predictions
SELECT row_number() OVER (ORDER BY arrival DESC)::INTEGER AS recency, record_ts, mid, rul FROM predictions QUALIFY recency <= 1000
