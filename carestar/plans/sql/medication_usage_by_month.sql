SELECT dm.med_name, dm.route, t.year, t.month, count(*) AS administrations,
       count(DISTINCT f.medication_admin_id) AS distinct_administrations,
       count(DISTINCT f.encounter_id) AS encounters
FROM fact_medication_admin f JOIN dim_medication dm ON f.med_key = dm.medication_key
JOIN dim_time t ON f.admin_date_key = t.date_key
GROUP BY dm.med_name, dm.route, t.year, t.month
