WITH m AS (SELECT t.year, t.month, CAST(sum(CAST(f.total_cost AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS total_cost
           FROM fact_encounter f JOIN dim_time t ON f.admit_date_key = t.date_key GROUP BY t.year, t.month)
SELECT a.year, a.month, a.total_cost, b.total_cost AS previous_total_cost,
       CAST(a.total_cost - b.total_cost AS DECIMAL(18, 2)) AS change
FROM m a LEFT JOIN m b ON b.year * 12 + b.month + 1 = a.year * 12 + a.month
