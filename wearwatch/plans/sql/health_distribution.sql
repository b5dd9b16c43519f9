-- uses: fleet
SELECT status, list_position(['critical', 'warning', 'normal'], status) AS severity, count(*) AS machines,
    count(*) / sum(count(*)) OVER () AS share, bool_and(status = 'normal') OVER () AS all_normal
FROM fleet GROUP BY status
