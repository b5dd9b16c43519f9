-- uses: model_inputs=readings_filled_both_ways, model_outputs
SELECT partition_id, msg_offset, mid, (50 - list_count(sensors))::INTEGER AS missing_sensors,
    zeros.rul_pred AS rul_zero_fill, means.rul_pred AS rul_mean_fill, zeros.status <> means.status AS band_changed
FROM readings JOIN model_outputs AS zeros ON zeros.input_id = arrival JOIN model_outputs AS means ON means.input_id = -arrival
