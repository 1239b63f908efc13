SELECT f.encounter_id, count(DISTINCT dm.med_name) AS drugs,
       count(DISTINCT f.medication_admin_id) AS administrations
FROM fact_medication_admin f LEFT JOIN dim_medication dm ON f.med_key = dm.medication_key
WHERE f.encounter_id IS NOT NULL
GROUP BY f.encounter_id HAVING count(DISTINCT dm.med_name) >= 5
