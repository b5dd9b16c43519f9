-- The log's unrounded numbers.
-- uses: log_text
SELECT line_no, ts_text, numbers[:50] AS sensors, numbers[51] AS rul
FROM (
    SELECT *, list_transform(cells, lambda cell: CASE
        WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(try_cast(cell AS DOUBLE))
        THEN try_cast(cell AS DOUBLE) END) AS numbers
    FROM log_text
)
