SELECT t.year, t.quarter, d.diagnosis_category,
       CAST(grouping(t.year) + grouping(t.quarter) + grouping(d.diagnosis_category) AS INTEGER) AS rollup_level,
       count(*) AS encounters,
       CAST(sum(CAST(f.total_cost AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS total_cost
FROM fact_encounter f JOIN dim_time t ON f.admit_date_key = t.date_key
LEFT JOIN dim_diagnosis d ON f.diagnosis_code = d.diagnosis_code
GROUP BY ROLLUP (t.year, t.quarter, d.diagnosis_category)
