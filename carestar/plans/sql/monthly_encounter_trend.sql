SELECT t.year, t.month, count(*) AS encounters, count(DISTINCT f.patient_key) AS patients,
       CAST(sum(f.length_of_stay_days) AS BIGINT) AS bed_days,
       CAST(sum(CAST(f.total_cost AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS total_cost
FROM fact_encounter f LEFT JOIN dim_time t ON f.admit_date_key = t.date_key
GROUP BY t.year, t.month
