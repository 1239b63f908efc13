SELECT medication_admin_id, encounter_id, patient_id, med_name, dose, route, admin_timestamp,
       timezone('UTC', received_at) AS received_at
FROM medications
ORDER BY received_at NULLS FIRST, medication_admin_id NULLS FIRST
LIMIT 3
