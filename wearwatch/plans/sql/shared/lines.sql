-- Every log line with its position, run, labels, rounded numbers and side of the split.
-- uses: log_numbers
WITH ordered AS (
    SELECT *, row_number() OVER log AS row_num, lag(rul) OVER log AS prev_rul,
        coalesce(rul - lag(rul) OVER log > 1, false) AS is_reset,
        list_transform(list_append(sensors, rul), lambda number:
            coalesce(round(try_cast(number::VARCHAR AS DECIMAL(38, 20)), 3)::VARCHAR::DOUBLE, number)) AS rounded
    FROM log_numbers WINDOW log AS (ORDER BY ts_text NULLS FIRST, line_no)
), runs AS (
    SELECT *, 1 + (count(*) FILTER (is_reset) OVER (ORDER BY row_num)) AS run FROM ordered
)
SELECT line_no, ts_text, row_num, rul, prev_rul, is_reset, run, 'M' || run AS machine_id,
    rounded[:50] AS sensors, rounded[51] AS hours_remaining_healthy,
    coalesce(rul < 24, false)::DOUBLE AS machine_failure_in_24hrs,
    list_count(rounded) = 51 AS complete,
    CASE WHEN regexp_full_match(ts_text, ' *\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d *') AND trim(ts_text, ' ') >= '0001'
        THEN try_cast(trim(ts_text, ' ') || '+00' AS TIMESTAMPTZ) END AS line_time,
    if(('0x' || md5('74:' || line_no)[:8])::BIGINT % 5 = 0, 'test', 'train') AS side,
    if(('0x' || md5('74:M' || run)[:8])::BIGINT % 5 = 0, 'test', 'train') AS run_side
FROM runs
