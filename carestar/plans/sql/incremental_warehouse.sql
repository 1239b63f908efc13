SELECT f.medication_admin_id, f.encounter_id, p.patient_id, m.med_name, m.route AS med_route, t.date AS admin_date,
       f.dose, f.route, f.admin_count
FROM fact_medication_admin f
LEFT JOIN dim_patient p ON f.patient_key = p.patient_key
LEFT JOIN dim_medication m ON f.med_key = m.medication_key
LEFT JOIN dim_time t ON f.admin_date_key = t.date_key
