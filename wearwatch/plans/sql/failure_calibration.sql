-- uses: model_inputs=lines_for_all_versions, scored_lines
SELECT model_version, least(floor(failure_prob * 10), 9) / 10 AS chance_from, count(*) AS line_count,
    avg(failure_prob) AS mean_chance, avg(machine_failure_in_24hrs) AS failure_rate,
    avg((failure_prob - machine_failure_in_24hrs) ** 2) AS brier_score
FROM scored_lines GROUP BY model_version, chance_from
