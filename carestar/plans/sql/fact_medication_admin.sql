SELECT m.medication_admin_id, f.encounter_id, p.patient_key, dm.medication_key AS med_key,
       CASE WHEN m.admin_d BETWEEN DATE '2010-01-01' AND DATE '2035-12-31'
            THEN CAST(date_diff('day', DATE '2010-01-01', m.admin_d) AS BIGINT) END AS admin_date_key,
       m.dose, m.route, 1 AS admin_count
FROM (
  SELECT *, CASE WHEN x.y <> '' THEN try_cast(x.y || '-' || lpad(coalesce(nullif(x.m, ''), '1'), 2, '0')
                 || '-' || lpad(coalesce(nullif(x.d, ''), '1'), 2, '0') AS DATE) END AS admin_d
  FROM (SELECT *, regexp_extract(regexp_replace(admin_timestamp, '^\s+|\s+$', '', 'g'),
                    '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?$', ['y', 'm', 'd']) AS x
        FROM silver_medications) AS s
) m
LEFT JOIN (SELECT encounter_id FROM fact_encounter) f ON m.encounter_id = f.encounter_id
LEFT JOIN dim_patient p ON m.patient_id = p.patient_id
LEFT JOIN dim_medication dm ON lower(trim(m.med_name, ' ')) = dm.med_name AND lower(trim(m.route, ' ')) = dm.route
