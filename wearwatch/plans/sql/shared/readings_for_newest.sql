-- Model inputs: every reading, for the highest version.
-- uses: readings
SELECT arrival AS input_id, (SELECT max(model_version) FROM model_versions) AS model_version, sensors FROM readings
