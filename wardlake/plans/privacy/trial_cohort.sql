SELECT * EXCLUDE (birth_year, city, zip3)
FROM (${research_extract_publish})
WHERE 2024 - birth_year >= 45 AND state IN ('NY', 'NJ', 'CT') AND total_encounters >= 5
ORDER BY total_lab_tests DESC, patient_hash_id LIMIT 500
