SELECT diagnosis_code, count(*) AS encounters, count(DISTINCT patient_key) AS patients,
       avg(length_of_stay_days) AS avg_stay_days,
       CAST(sum(CAST(total_cost AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS total_cost,
       avg(total_cost) AS avg_cost
FROM fact_encounter GROUP BY diagnosis_code
