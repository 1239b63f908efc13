WITH kept AS (SELECT DISTINCT encounter_id FROM silver_encounters)
SELECT m.medication_admin_id, m.encounter_id, m.patient_id, timezone('UTC', m.received_at) AS received_at,
       CASE WHEN m.encounter_id IS NULL THEN 'no_encounter_id'
            WHEN m.encounter_id IN (SELECT encounter_id FROM encounters) THEN 'encounter_rejected'
            ELSE 'unknown_encounter' END AS reason
FROM medications m
WHERE m.encounter_id IS NULL OR m.encounter_id NOT IN (SELECT encounter_id FROM kept)
