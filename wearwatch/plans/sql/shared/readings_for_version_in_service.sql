-- Model inputs: every reading, for the version saved last before it arrived.
-- uses: readings
SELECT arrival AS input_id, model_version, sensors FROM readings JOIN model_versions ON saved_at <= record_ts
QUALIFY row_number() OVER (PARTITION BY arrival ORDER BY saved_at DESC, model_version DESC) = 1
