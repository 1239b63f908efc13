SELECT diagnosis_code,
       CASE left(diagnosis_code, 1) WHEN 'I' THEN 'Cardiology' WHEN 'E' THEN 'Endocrinology'
            WHEN 'J' THEN 'Respiratory' ELSE 'General' END AS diagnosis_category,
       CAST(row_number() OVER (ORDER BY diagnosis_code) - 1 AS BIGINT) AS diagnosis_key
FROM (SELECT DISTINCT upper(trim(diagnosis_code, ' ')) AS diagnosis_code
      FROM silver_encounters WHERE diagnosis_code IS NOT NULL) AS d
