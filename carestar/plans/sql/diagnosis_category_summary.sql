SELECT d.diagnosis_category, CAST(sum(f.encounter_count) AS BIGINT) AS encounters,
       CAST(sum(f.length_of_stay_days) AS BIGINT) AS bed_days,
       CAST(sum(CAST(f.total_cost AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS total_cost
FROM fact_encounter f LEFT JOIN dim_diagnosis d ON f.diagnosis_code = d.diagnosis_code
GROUP BY d.diagnosis_category
