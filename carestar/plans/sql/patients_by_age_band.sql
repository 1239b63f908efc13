SELECT CASE WHEN age IS NULL THEN NULL WHEN age <= 17 THEN '0-17' WHEN age <= 34 THEN '18-34'
            WHEN age <= 49 THEN '35-49' WHEN age <= 64 THEN '50-64' WHEN age <= 79 THEN '65-79'
            ELSE '80+' END AS age_band,
       gender, count(*) AS patients
FROM dim_patient GROUP BY ALL
