SELECT p.patient_id, coalesce(e.encounters, 0) AS encounters, coalesce(e.bed_days, 0) AS bed_days,
       e.total_cost, coalesce(m.administrations, 0) AS administrations,
       t1.date AS first_admit, t2.date AS last_admit
FROM dim_patient p
LEFT JOIN (SELECT patient_key, count(*) AS encounters, CAST(sum(length_of_stay_days) AS BIGINT) AS bed_days,
                  CAST(sum(CAST(total_cost AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS total_cost,
                  min(admit_date_key) AS k1, max(admit_date_key) AS k2
           FROM fact_encounter GROUP BY patient_key) e ON e.patient_key = p.patient_key
LEFT JOIN (SELECT patient_key, count(*) AS administrations FROM fact_medication_admin
           GROUP BY patient_key) m ON m.patient_key = p.patient_key
LEFT JOIN dim_time t1 ON t1.date_key = e.k1
LEFT JOIN dim_time t2 ON t2.date_key = e.k2
WHERE e.patient_key IS NOT NULL OR m.patient_key IS NOT NULL
