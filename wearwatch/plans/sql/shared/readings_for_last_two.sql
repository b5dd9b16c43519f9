-- Model inputs: every reading, for the two highest versions.
-- uses: readings
SELECT arrival AS input_id, unnest((SELECT max(model_version, 2) FROM model_versions)) AS model_version, sensors FROM readings
