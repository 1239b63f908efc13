SELECT encounter_id, reference_date, received_at,
       CAST(date_diff('day', reference_date, CAST(received_at AS DATE)) AS INTEGER) AS lag_days
FROM (
  SELECT encounter_id, timezone('UTC', received_at) AS received_at,
         coalesce(
           CASE WHEN o.y <> '' THEN try_cast(o.y || '-' || lpad(coalesce(nullif(o.m, ''), '1'), 2, '0')
                || '-' || lpad(coalesce(nullif(o.d, ''), '1'), 2, '0') AS DATE) END,
           CASE WHEN a.y <> '' THEN try_cast(a.y || '-' || lpad(coalesce(nullif(a.m, ''), '1'), 2, '0')
                || '-' || lpad(coalesce(nullif(a.d, ''), '1'), 2, '0') AS DATE) END) AS reference_date
  FROM (SELECT *,
          regexp_extract(regexp_replace(admit_date, '^\s+|\s+$', '', 'g'),
                         '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?$', ['y', 'm', 'd']) AS a,
          regexp_extract(regexp_replace(discharge_date, '^\s+|\s+$', '', 'g'),
                         '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?$', ['y', 'm', 'd']) AS o
        FROM encounters) AS r
) AS t
WHERE reference_date IS NOT NULL AND date_diff('day', reference_date, CAST(received_at AS DATE)) > 30
