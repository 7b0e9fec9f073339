SELECT *, encounter_count / nullif(patient_count, 0) AS encounters_per_patient,
    lab_result_count / nullif(encounter_count, 0) AS labs_per_encounter
FROM (
    SELECT (SELECT count(*) FROM current_patients) AS patient_count,
        (SELECT count(*) FROM current_encounters) AS encounter_count,
        (SELECT count(*) FROM current_labs) AS lab_result_count
)
