WITH people AS (
  SELECT patient_id, {'first_name': first_name, 'last_name': last_name, 'gender': gender, 'dob': dob, 'zip': zip} AS patient
  FROM silver_patients QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY received_at DESC) = 1),
given AS (
  SELECT encounter_id, list({'medication_admin_id': medication_admin_id, 'med_name': med_name, 'dose': dose, 'route': route,
                             'admin_time': admin_time} ORDER BY admin_time NULLS LAST, medication_admin_id) AS medications
  FROM (SELECT * FROM silver_medications
        QUALIFY row_number() OVER (PARTITION BY medication_admin_id ORDER BY received_at DESC) = 1)
  GROUP BY encounter_id)
SELECT s.encounter_id, s.patient_id, provider_id, diagnosis_code, admit_date, discharge_date, total_cost, patient,
       coalesce(medications, []) AS medications
FROM (SELECT * FROM silver_encounters
      QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY received_at DESC) = 1) AS s
LEFT JOIN people ON people.patient_id = s.patient_id
LEFT JOIN given ON given.encounter_id = s.encounter_id
