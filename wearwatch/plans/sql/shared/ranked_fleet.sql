-- The fleet in queue order, with RUL rounded to two decimals, halves to even.
-- uses: fleet
WITH shown AS (
    SELECT * REPLACE (coalesce(if(abs(exact) % 0.02 = 0.005, trunc(exact, 2), round(exact, 2))::VARCHAR::DOUBLE, rul) AS rul)
    FROM (SELECT *, try_cast(rul::VARCHAR AS DECIMAL(38, 20)) AS exact FROM fleet)
)
SELECT *, row_number() OVER (ORDER BY rul, first_arrival) AS queue_rank FROM shown
