-- uses: model_inputs=readings_for_version_in_service, model_outputs
SELECT partition_id, msg_offset, mid, ts_text, model_version, status_label, rul_pred
FROM readings JOIN model_outputs ON input_id = arrival
