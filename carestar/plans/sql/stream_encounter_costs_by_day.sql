WITH typed AS (
  SELECT encounter_id, received_at, total_cost, admit_date, discharge_date,
         admit_date IS NOT NULL AND discharge_date IS NOT NULL
           AND date_diff('day', admit_date, discharge_date) >= 0 AS passes
  FROM (
    SELECT encounter_id, timezone('UTC', received_at) AS received_at,
           CASE WHEN a.y <> '' THEN try_cast(a.y || '-' || lpad(coalesce(nullif(a.m, ''), '1'), 2, '0')
                || '-' || lpad(coalesce(nullif(a.d, ''), '1'), 2, '0') AS DATE) END AS admit_date,
           CASE WHEN o.y <> '' THEN try_cast(o.y || '-' || lpad(coalesce(nullif(o.m, ''), '1'), 2, '0')
                || '-' || lpad(coalesce(nullif(o.d, ''), '1'), 2, '0') AS DATE) END AS discharge_date,
           CASE WHEN regexp_full_match(c, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(c AS DOUBLE) END AS total_cost
    FROM (SELECT *,
            regexp_extract(regexp_replace(admit_date, '^\s+|\s+$', '', 'g'),
                           '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?$', ['y', 'm', 'd']) AS a,
            regexp_extract(regexp_replace(discharge_date, '^\s+|\s+$', '', 'g'),
                           '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?$', ['y', 'm', 'd']) AS o,
            regexp_replace(total_cost, '^\s+|\s+$', '', 'g') AS c
          FROM encounters) AS raw) AS t),
current AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY received_at DESC) AS pick
                           FROM typed) AS r WHERE pick = 1)
SELECT admit_date, count(*) AS encounters,
       CAST(sum(CAST(total_cost AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS total_cost
FROM current WHERE passes GROUP BY admit_date
