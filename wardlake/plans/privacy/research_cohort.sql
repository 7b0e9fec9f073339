SELECT * REPLACE (if(age_group = '90+', NULL, birth_year) AS birth_year, NULL::VARCHAR AS city)
FROM (${research_extract_publish})
