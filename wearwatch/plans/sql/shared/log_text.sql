-- The log with its 51 numeric cells in one list.
SELECT line_no, ts_text, list_value(*COLUMNS('^(sensor_\d\d|rul)$')) AS cells FROM sensor_history
