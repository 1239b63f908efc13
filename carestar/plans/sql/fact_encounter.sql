SELECT e.encounter_id, p.patient_key, pr.provider_key,
       CASE WHEN e.admit_date BETWEEN DATE '2010-01-01' AND DATE '2035-12-31'
            THEN CAST(date_diff('day', DATE '2010-01-01', e.admit_date) AS BIGINT) END AS admit_date_key,
       CASE WHEN e.discharge_date BETWEEN DATE '2010-01-01' AND DATE '2035-12-31'
            THEN CAST(date_diff('day', DATE '2010-01-01', e.discharge_date) AS BIGINT) END AS discharge_date_key,
       e.length_of_stay AS length_of_stay_days, e.length_of_stay * 24.0 AS length_of_stay_hours,
       e.total_cost, d.diagnosis_code, 1 AS encounter_count
FROM silver_encounters e
LEFT JOIN dim_patient p ON e.patient_id = p.patient_id
LEFT JOIN dim_provider pr ON e.provider_id = pr.provider_id
LEFT JOIN dim_diagnosis d ON e.diagnosis_code = d.diagnosis_code
