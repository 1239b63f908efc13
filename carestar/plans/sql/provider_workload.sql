SELECT p.provider_id, count(*) AS encounters, count(DISTINCT f.patient_key) AS patients,
       CAST(sum(f.length_of_stay_days) AS BIGINT) AS bed_days,
       CAST(sum(CAST(f.total_cost AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS total_cost
FROM fact_encounter f JOIN dim_provider p ON f.provider_key = p.provider_key
GROUP BY p.provider_key, p.provider_id
