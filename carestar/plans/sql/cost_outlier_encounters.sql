WITH c AS (SELECT f.encounter_id, f.total_cost, d.diagnosis_category
           FROM fact_encounter f LEFT JOIN dim_diagnosis d ON f.diagnosis_code = d.diagnosis_code),
     q AS (SELECT diagnosis_category, quantile_cont(total_cost, 0.99) AS p99 FROM c GROUP BY diagnosis_category)
SELECT c.encounter_id, c.diagnosis_category, c.total_cost, q.p99 AS category_p99,
       CASE WHEN q.p99 <> 0 THEN c.total_cost / q.p99 END AS ratio
FROM c JOIN q ON c.diagnosis_category IS NOT DISTINCT FROM q.diagnosis_category
WHERE c.total_cost > q.p99
