SELECT encounter_id, patient_id, provider_id, diagnosis_code, admit_date, discharge_date,
       total_cost, received_at, length_of_stay,
       TIMESTAMP '2026-01-15 00:00:00' AS ingested_at, 2026 AS ingest_year, 1 AS ingest_month
FROM (
  SELECT *, CAST(date_diff('day', admit_date, discharge_date) AS INTEGER) AS length_of_stay
  FROM (
    SELECT encounter_id, patient_id, provider_id, diagnosis_code,
           CASE WHEN a.y <> '' THEN try_cast(a.y || '-' || lpad(coalesce(nullif(a.m, ''), '1'), 2, '0')
                || '-' || lpad(coalesce(nullif(a.d, ''), '1'), 2, '0') AS DATE) END AS admit_date,
           CASE WHEN o.y <> '' THEN try_cast(o.y || '-' || lpad(coalesce(nullif(o.m, ''), '1'), 2, '0')
                || '-' || lpad(coalesce(nullif(o.d, ''), '1'), 2, '0') AS DATE) END AS discharge_date,
           CASE WHEN regexp_full_match(c, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(c AS DOUBLE) END AS total_cost,
           timezone('UTC', received_at) AS received_at
    FROM (
      SELECT *,
             regexp_extract(regexp_replace(admit_date, '^\s+|\s+$', '', 'g'),
                            '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?$', ['y', 'm', 'd']) AS a,
             regexp_extract(regexp_replace(discharge_date, '^\s+|\s+$', '', 'g'),
                            '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?$', ['y', 'm', 'd']) AS o,
             regexp_replace(total_cost, '^\s+|\s+$', '', 'g') AS c
      FROM encounters
    ) AS raw
  ) AS typed
) AS measured
WHERE admit_date IS NOT NULL AND discharge_date IS NOT NULL AND length_of_stay >= 0
