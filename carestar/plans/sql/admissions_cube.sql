SELECT p.gender, d.diagnosis_category, grouping(p.gender) = 1 AS gender_rolled,
       grouping(d.diagnosis_category) = 1 AS category_rolled,
       count(*) AS encounters, CAST(sum(f.length_of_stay_days) AS BIGINT) AS bed_days
FROM fact_encounter f LEFT JOIN dim_patient p ON f.patient_key = p.patient_key
LEFT JOIN dim_diagnosis d ON f.diagnosis_code = d.diagnosis_code
GROUP BY CUBE (p.gender, d.diagnosis_category)
