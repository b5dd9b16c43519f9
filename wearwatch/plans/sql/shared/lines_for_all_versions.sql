-- Model inputs: every complete line, for every version.
-- uses: lines
SELECT line_no AS input_id, unnest((SELECT list(model_version) FROM model_versions)) AS model_version, sensors
FROM lines WHERE complete
