SELECT * EXCLUDE (_cdc_timestamp, _cdc_operation, _cdc_seq) FROM current_patients
