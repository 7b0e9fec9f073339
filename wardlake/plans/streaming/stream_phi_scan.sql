SELECT table_name, column_name, kind, event_date, count(*) AS row_count,
    NOT (table_name = 'patient_changes' AND column_name = lower(kind)) AS unexpected
FROM (${text_values}), unnest(kinds) found(kind)
WHERE table_name IN ('patient_changes', 'encounter_changes', 'query_history')
GROUP BY 1, 2, 3, 4
