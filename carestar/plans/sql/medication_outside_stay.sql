WITH spans AS (SELECT encounter_id, min(admit_date) AS admit_date, max(discharge_date) AS discharge_date
               FROM silver_encounters GROUP BY encounter_id),
     given AS (
       SELECT medication_admin_id, encounter_id,
              CASE WHEN x.y <> '' THEN try_cast(x.y || '-' || lpad(coalesce(nullif(x.m, ''), '1'), 2, '0')
                   || '-' || lpad(coalesce(nullif(x.d, ''), '1'), 2, '0') AS DATE) END AS admin_date
       FROM (SELECT *, regexp_extract(regexp_replace(admin_timestamp, '^\s+|\s+$', '', 'g'),
                         '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?$', ['y', 'm', 'd']) AS x
             FROM medications) AS r)
SELECT g.medication_admin_id, g.encounter_id, g.admin_date, s.admit_date, s.discharge_date,
       CAST(CASE WHEN g.admin_date > s.discharge_date THEN date_diff('day', s.discharge_date, g.admin_date)
                 ELSE date_diff('day', s.admit_date, g.admin_date) END AS INTEGER) AS days_outside
FROM given g JOIN spans s ON g.encounter_id = s.encounter_id
WHERE g.admin_date IS NOT NULL AND (g.admin_date < s.admit_date OR g.admin_date > s.discharge_date)
