SELECT d.diagnosis_category, count(f.total_cost) AS costed,
       quantile_cont(f.total_cost, 0.5) AS p50, quantile_cont(f.total_cost, 0.9) AS p90
FROM fact_encounter f LEFT JOIN dim_diagnosis d ON f.diagnosis_code = d.diagnosis_code
GROUP BY d.diagnosis_category
