-- Every reading with the outputs of the highest version.
-- uses: model_inputs=readings_for_newest, model_outputs
SELECT * FROM readings JOIN model_outputs ON input_id = arrival
