SELECT encounter_id, patient_id, provider_id, diagnosis_code, admit_date, discharge_date, total_cost,
       timezone('UTC', received_at) AS received_at,
       CASE WHEN ad IS NULL THEN 'bad_admit_date' WHEN dd IS NULL THEN 'bad_discharge_date'
            ELSE 'discharge_before_admit' END AS reason
FROM (
  SELECT *,
         CASE WHEN a.y <> '' THEN try_cast(a.y || '-' || lpad(coalesce(nullif(a.m, ''), '1'), 2, '0')
              || '-' || lpad(coalesce(nullif(a.d, ''), '1'), 2, '0') AS DATE) END AS ad,
         CASE WHEN o.y <> '' THEN try_cast(o.y || '-' || lpad(coalesce(nullif(o.m, ''), '1'), 2, '0')
              || '-' || lpad(coalesce(nullif(o.d, ''), '1'), 2, '0') AS DATE) END AS dd
  FROM (SELECT *,
          regexp_extract(regexp_replace(admit_date, '^\s+|\s+$', '', 'g'),
                         '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?$', ['y', 'm', 'd']) AS a,
          regexp_extract(regexp_replace(discharge_date, '^\s+|\s+$', '', 'g'),
                         '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?$', ['y', 'm', 'd']) AS o
        FROM encounters) AS r
) AS t
WHERE ad IS NULL OR dd IS NULL OR dd < ad
