WITH RECURSIVE stays AS (
    FROM current_encounters
    WHERE upper(encounter_type) IN ('INPATIENT', 'EMERGENCY')
        AND patient_id IS NOT NULL AND encounter_date IS NOT NULL
), links AS (
    SELECT unnest([a.encounter_id, b.encounter_id]) AS here,
        unnest([b.encounter_id, a.encounter_id]) AS there
    FROM stays a JOIN stays b USING (patient_id)
    WHERE upper(a.encounter_status) = 'DISCHARGED' AND b.encounter_date > a.discharge_date
        AND b.encounter_date::DATE - a.discharge_date::DATE <= 30
), reachable(encounter_id, here) AS (
    SELECT encounter_id, encounter_id FROM stays
    UNION SELECT encounter_id, there FROM reachable JOIN links USING (here)
)
SELECT s.encounter_id, s.patient_id, min(here) AS episode_id, count(*) AS episode_stays,
    min(other.encounter_date) AS episode_start
FROM stays s JOIN reachable r ON r.encounter_id = s.encounter_id
JOIN stays other ON other.encounter_id = r.here
GROUP BY ALL
