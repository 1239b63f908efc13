SELECT d.diagnosis_category, count(*) AS admissions,
       CAST(sum(CASE WHEN t.is_weekend THEN 1 ELSE 0 END) AS BIGINT) AS weekend_admissions,
       sum(CASE WHEN t.is_weekend THEN 1 ELSE 0 END) / count(*) AS weekend_share
FROM fact_encounter f JOIN dim_time t ON f.admit_date_key = t.date_key
LEFT JOIN dim_diagnosis d ON f.diagnosis_code = d.diagnosis_code
GROUP BY d.diagnosis_category
