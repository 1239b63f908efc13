SELECT f.patient_key, f.encounter_id, t.date AS admit_date,
       CAST(sum(CAST(f.total_cost AS DECIMAL(18, 2))) OVER w AS DECIMAL(18, 2)) AS cumulative_cost,
       count(*) OVER w AS encounter_number
FROM fact_encounter f JOIN dim_time t ON f.admit_date_key = t.date_key
WHERE f.patient_key IS NOT NULL
WINDOW w AS (PARTITION BY f.patient_key ORDER BY f.admit_date_key RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
