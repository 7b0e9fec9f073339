-- Each record's last change, unless that deleted it. Put before every query's own SQL.
WITH current_patients AS (
    FROM patient_changes
    QUALIFY _cdc_operation IN ('INSERT', 'UPDATE') AND 1 = row_number() OVER (
        PARTITION BY patient_id ORDER BY _cdc_timestamp DESC, _cdc_seq DESC)
), current_encounters AS (
    FROM encounter_changes
    QUALIFY _cdc_operation IN ('INSERT', 'UPDATE') AND 1 = row_number() OVER (
        PARTITION BY encounter_id ORDER BY _cdc_timestamp DESC, _cdc_seq DESC)
), current_prescriptions AS (
    FROM prescription_changes
    QUALIFY _cdc_operation IN ('INSERT', 'UPDATE') AND 1 = row_number() OVER (
        PARTITION BY prescription_id ORDER BY _cdc_timestamp DESC, _cdc_seq DESC)
), current_labs AS (
    FROM lab_result_changes
    QUALIFY _cdc_operation IN ('INSERT', 'UPDATE') AND 1 = row_number() OVER (
        PARTITION BY lab_result_id ORDER BY _cdc_timestamp DESC, _cdc_seq DESC)
), current_vitals AS (
    FROM vital_sign_changes
    QUALIFY _cdc_operation IN ('INSERT', 'UPDATE') AND 1 = row_number() OVER (
        PARTITION BY vital_sign_id ORDER BY _cdc_timestamp DESC, _cdc_seq DESC)
)
