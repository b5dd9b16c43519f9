-- Model inputs: each machine's last replayed line, for the highest version.
-- uses: replayed
SELECT arrival AS input_id, (SELECT max(model_version) FROM model_versions) AS model_version, sensors FROM replayed
QUALIFY arrival = max(arrival) OVER (PARTITION BY trim(motor_id, ' '))
