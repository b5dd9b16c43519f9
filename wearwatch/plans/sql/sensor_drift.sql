-- uses: log_numbers, reading_cells
WITH baseline AS (
    FROM (SELECT unnest(range(1, 51)) AS pos, unnest(sensors) AS sensor_value FROM log_numbers) WHERE sensor_value IS NOT NULL
), deciles AS (
    SELECT pos, [ascending[(decile * len(ascending) + 9) // 10] FOR decile IN range(1, 10)] AS cuts
    FROM (SELECT pos, list(sensor_value ORDER BY sensor_value) AS ascending FROM baseline GROUP BY pos)
), expected AS (
    SELECT pos, count(*) AS base_count, histogram(len([cut FOR cut IN cuts IF cut < sensor_value])) AS base_bins
    FROM baseline JOIN deciles USING (pos) GROUP BY pos
), observed AS (
    SELECT pos, sensor, date_trunc('week', make_timestamp(epoch_us(record_ts)))::DATE AS week_start, count(*) AS value_count,
        histogram(len([cut FOR cut IN cuts IF cut < sensor_value])) AS live_bins
    FROM reading_cells JOIN deciles USING (pos) WHERE sensor_value IS NOT NULL GROUP BY pos, sensor, week_start
), shares AS (
    SELECT sensor, week_start, value_count, (coalesce(live_bins[bin], 0) + 0.5) / (value_count + 5) AS live,
        (coalesce(base_bins[bin], 0) + 0.5) / (base_count + 5) AS base
    FROM (SELECT *, unnest(range(10)) AS bin FROM observed JOIN expected USING (pos))
)
SELECT sensor, week_start, value_count, sum((live - base) * ln(live / base)) AS psi, psi > 0.2 AS drifted
FROM shares GROUP BY sensor, week_start, value_count
