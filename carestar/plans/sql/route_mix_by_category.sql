WITH cats AS (SELECT DISTINCT f.encounter_id, d.diagnosis_category
              FROM fact_encounter f LEFT JOIN dim_diagnosis d ON f.diagnosis_code = d.diagnosis_code),
     given AS (SELECT DISTINCT m.medication_admin_id, lower(trim(m.route, ' ')) AS route, c.diagnosis_category
               FROM fact_medication_admin m JOIN cats c ON m.encounter_id = c.encounter_id
               WHERE m.encounter_id IS NOT NULL)
SELECT diagnosis_category, route, count(*) AS administrations,
       count(*) / sum(count(*)) OVER (PARTITION BY diagnosis_category) AS share
FROM given GROUP BY diagnosis_category, route
