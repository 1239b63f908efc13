SELECT CASE WHEN length(trim(p.zip, ' ')) >= 3 THEN left(trim(p.zip, ' '), 3) END AS zip3,
       count(*) AS patients, CAST(coalesce(sum(e.n), 0) AS BIGINT) AS encounters,
       CAST(sum(e.cost) AS DECIMAL(18, 2)) AS total_cost
FROM dim_patient p
LEFT JOIN (SELECT patient_key, count(*) AS n, sum(CAST(total_cost AS DECIMAL(18, 2))) AS cost
           FROM fact_encounter GROUP BY patient_key) e ON e.patient_key = p.patient_key
GROUP BY 1
