SELECT CAST(row_number() OVER (ORDER BY med_name NULLS FIRST, route NULLS FIRST) - 1 AS BIGINT) AS medication_key,
       med_name, route
FROM (SELECT DISTINCT lower(trim(med_name, ' ')) AS med_name, lower(trim(route, ' ')) AS route
      FROM silver_medications) AS m
