WITH RECURSIVE keyed AS (
    SELECT patient_id, regexp_replace(ssn, '[^0-9]', '', 'g') AS digits,
        lower(trim(email, ' ')) AS mail
    FROM current_patients
), links(here, there) AS (
    SELECT a.patient_id, b.patient_id FROM keyed a JOIN keyed b USING (digits)
    WHERE length(digits) = 9 AND digits <> '000000000'
    UNION SELECT a.patient_id, b.patient_id FROM keyed a JOIN keyed b USING (mail)
    WHERE contains(mail, '@')
), reachable(patient_id, here) AS (
    SELECT patient_id, patient_id FROM keyed
    UNION SELECT patient_id, there FROM reachable JOIN links USING (here)
)
SELECT patient_id, min(here) AS person_id, count(*) AS group_size FROM reachable GROUP BY ALL
