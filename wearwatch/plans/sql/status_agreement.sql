-- uses: fleet
SELECT original_status, status, count(*) AS messages, count(*) / sum(count(*)) OVER () AS share,
    count(DISTINCT mid) AS machines, count(*) FILTER (arrival IN (SELECT arrival FROM fleet)) AS current_machines
FROM predictions GROUP BY original_status, status
