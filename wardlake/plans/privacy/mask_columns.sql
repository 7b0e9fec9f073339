SELECT * EXCLUDE (created_at, updated_at, deleted_at) REPLACE (
    left(first_name, 1) || '****' AS first_name, left(last_name, 1) || '****' AS last_name,
    '***-**-****' AS ssn, '***-***-' || right(phone, 4) AS phone,
    if(email IS NULL, NULL,
        left(split_part(email, '@', 1), 2) || '***@' || split_part(email, '@', 2))
        AS email)
FROM patient_changes
