-- Complete lines with model outputs; those of the highest version unless `model_inputs` says otherwise.
-- uses: model_inputs=lines_for_newest, model_outputs
SELECT *, machine_failure_in_24hrs = 1 AS failing FROM lines JOIN model_outputs ON input_id = line_no
