-- uses: log_text, log_numbers, sensor_names
WITH cell_values AS (
    SELECT line_no, unnest(range(1, 52)) AS pos, unnest(cells) AS cell, unnest(list_append(sensors, rul)) AS number
    FROM log_text JOIN log_numbers USING (line_no)
)
SELECT sensor AS column_name, count(line_no) - count(cell) AS null_cells, count(number) AS number_cells,
    count(cell) - count(number) AS bad_cells, count(DISTINCT number) AS distinct_values,
    min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value, stddev_samp(number) AS std_value
FROM (FROM sensor_names UNION ALL SELECT 51, 'rul') LEFT JOIN cell_values USING (pos) GROUP BY sensor
