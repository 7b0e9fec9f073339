WITH cleaned AS (
    SELECT patient_id, upper(trim(last_name, ' ')) AS last_name, upper(state) AS state,
        lower(trim(email, ' ')) AS email, phone
    FROM current_patients
)
SELECT 'engineer_001' AS user_name, * FROM cleaned
UNION ALL
SELECT user_name, patient_id, last_name, state,
    if(email IS NULL, NULL,
        left(split_part(email, '@', 1), 2) || '***@' || split_part(email, '@', 2)),
    '***-***-' || right(phone, 4)
FROM cleaned JOIN (SELECT DISTINCT * FROM state_grants) USING (state)
WHERE user_name IN ('analyst_001', 'analyst_002', 'analyst_005')
