SELECT medication_admin_id, encounter_id, patient_id, med_name, dose, route, admin_timestamp,
       received_at, admin_time
FROM (SELECT *, row_number() OVER (PARTITION BY medication_admin_id ORDER BY received_at) AS pick
      FROM silver_medications) AS ranked
WHERE pick = 1
