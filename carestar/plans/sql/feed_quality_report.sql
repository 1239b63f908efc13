WITH p AS (SELECT * FROM patients), e AS (SELECT * FROM encounters), m AS (SELECT * FROM medications),
cols AS (
  SELECT 'patients' AS feed, c.column_name, c.v, c.parsed_null FROM p,
    LATERAL (VALUES ('patient_id', patient_id, false), ('first_name', first_name, false),
                    ('last_name', last_name, false),
                    ('dob', dob, NOT regexp_full_match(dob, '\d{4}-\d{2}-\d{2}') OR try_cast(dob AS DATE) IS NULL),
                    ('gender', gender, false), ('zip', zip, false)) AS c(column_name, v, parsed_null)
  UNION ALL
  SELECT 'encounters', c.column_name, c.v, c.parsed_null FROM (SELECT *,
      regexp_extract(regexp_replace(admit_date, '^\s+|\s+$', '', 'g'), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?$', ['y', 'm', 'd']) AS a,
      regexp_extract(regexp_replace(discharge_date, '^\s+|\s+$', '', 'g'), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?$', ['y', 'm', 'd']) AS o,
      regexp_replace(total_cost, '^\s+|\s+$', '', 'g') AS tc FROM e) AS r,
    LATERAL (VALUES ('encounter_id', encounter_id, false), ('patient_id', patient_id, false),
                    ('provider_id', provider_id, false), ('diagnosis_code', diagnosis_code, false),
                    ('admit_date', admit_date, a.y = '' OR try_cast(a.y || '-' || lpad(coalesce(nullif(a.m, ''), '1'), 2, '0') || '-' || lpad(coalesce(nullif(a.d, ''), '1'), 2, '0') AS DATE) IS NULL),
                    ('discharge_date', discharge_date, o.y = '' OR try_cast(o.y || '-' || lpad(coalesce(nullif(o.m, ''), '1'), 2, '0') || '-' || lpad(coalesce(nullif(o.d, ''), '1'), 2, '0') AS DATE) IS NULL),
                    ('total_cost', total_cost, NOT regexp_full_match(tc, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') OR try_cast(tc AS DOUBLE) IS NULL)
             ) AS c(column_name, v, parsed_null)
  UNION ALL
  SELECT 'medications', c.column_name, c.v, c.parsed_null FROM (SELECT *,
      regexp_extract(regexp_replace(admin_timestamp, '^\s+|\s+$', '', 'g'),
        '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?)?$',
        ['d', 'h', 'mi', 's', 'f', 'z']) AS t FROM m) AS r,
    LATERAL (VALUES ('medication_admin_id', medication_admin_id, false), ('encounter_id', encounter_id, false),
                    ('patient_id', patient_id, false), ('med_name', med_name, false), ('dose', dose, false),
                    ('route', route, false),
                    ('admin_timestamp', admin_timestamp, t.d = '' OR try_cast(t.d || ' ' || coalesce(nullif(t.h, ''), '00') || ':' || coalesce(nullif(t.mi, ''), '00') || ':' || coalesce(nullif(t.s, ''), '00') || '.' || rpad(t.f, 6, '0') || CASE WHEN t.z IN ('', 'Z') THEN '+00:00' ELSE t.z END AS TIMESTAMPTZ) IS NULL)
             ) AS c(column_name, v, parsed_null))
SELECT feed, column_name, count(*) AS rows,
       count(*) FILTER (WHERE v IS NULL) AS null_count,
       count(*) FILTER (WHERE v IS NOT NULL AND regexp_full_match(v, '[ \t\x{A0}]*')) AS blank_count,
       count(*) FILTER (WHERE v IS NOT NULL AND NOT regexp_full_match(v, '[ \t\x{A0}]*') AND parsed_null) AS unparsed_count
FROM cols GROUP BY feed, column_name
