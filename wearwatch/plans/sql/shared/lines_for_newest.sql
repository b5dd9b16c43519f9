-- Model inputs: every complete line, for the highest version.
-- uses: lines
SELECT line_no AS input_id, (SELECT max(model_version) FROM model_versions) AS model_version, sensors FROM lines WHERE complete
