SELECT medication_admin_id, encounter_id, patient_id, med_name, dose, route, admin_timestamp,
       timezone('UTC', received_at) AS received_at,
       CASE WHEN t.d <> '' THEN timezone('UTC', try_cast(
            t.d || ' ' || coalesce(nullif(t.h, ''), '00') || ':' || coalesce(nullif(t.mi, ''), '00')
            || ':' || coalesce(nullif(t.s, ''), '00') || '.' || rpad(t.f, 6, '0')
            || CASE WHEN t.z IN ('', 'Z') THEN '+00:00' ELSE t.z END AS TIMESTAMPTZ)) END AS admin_time,
       TIMESTAMP '2026-01-15 00:00:00' AS ingested_at, 2026 AS ingest_year, 1 AS ingest_month
FROM (
  SELECT *, regexp_extract(regexp_replace(admin_timestamp, '^\s+|\s+$', '', 'g'),
    '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?)?$',
    ['d', 'h', 'mi', 's', 'f', 'z']) AS t
  FROM medications
) AS raw
