WITH kept AS (
  SELECT encounter_id, received_at, CAST(any_value(total_cost) AS DECIMAL(18, 2)) AS cost, count(*) AS copies
  FROM silver_encounters GROUP BY encounter_id, received_at),
bills AS (
  SELECT encounter_id, timezone('UTC', received_at) AS received_at,
         any_value(regexp_replace(replace(replace(total_cost, '$', ''), ',', ''), '^\s+|\s+$', '', 'g')) AS t
  FROM encounters GROUP BY encounter_id, received_at),
current AS (
  SELECT b.*, k.encounter_id IS NOT NULL AS is_kept, k.cost,
         CASE WHEN regexp_full_match(t, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
              THEN CAST(try_cast(t AS DOUBLE) AS DECIMAL(18, 2)) END AS full_cost
  FROM (SELECT * FROM bills QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY received_at DESC) = 1) AS b
  LEFT JOIN kept k ON k.encounter_id = b.encounter_id AND k.received_at = b.received_at),
amounts AS (
  SELECT 'reported' AS line, CAST(total_cost AS DECIMAL(18, 2)) AS v FROM silver_encounters
  UNION ALL SELECT 'repeated_rows', -cost FROM (SELECT cost, unnest(range(1, copies)) FROM kept) AS repeated
  UNION ALL SELECT 'replaced_bills', -k.cost FROM kept k
            WHERE NOT EXISTS (FROM current c WHERE c.encounter_id = k.encounter_id AND c.received_at = k.received_at)
  UNION ALL SELECT 'unread_amounts', full_cost FROM current WHERE is_kept AND cost IS NULL
  UNION ALL SELECT 'dropped_stays', full_cost FROM current WHERE NOT is_kept
  UNION ALL SELECT 'billed', full_cost FROM current)
SELECT line, count(v) AS row_count, CAST(coalesce(sum(v), 0) AS DECIMAL(18, 2)) AS amount
FROM (VALUES ('reported'), ('repeated_rows'), ('replaced_bills'), ('unread_amounts'), ('dropped_stays'), ('billed')) AS lines(line)
LEFT JOIN amounts USING (line)
GROUP BY line
