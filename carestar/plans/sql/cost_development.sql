WITH landed AS (SELECT DISTINCT encounter_id, timezone('UTC', received_at) AS received_at FROM encounters),
bills AS (
  SELECT l.encounter_id, l.received_at, lead(l.received_at) OVER (PARTITION BY l.encounter_id ORDER BY l.received_at) AS replaced_at,
         CAST(date_trunc('month', s.admit_date) AS DATE) AS admit_month, CAST(s.total_cost AS DECIMAL(18, 2)) AS cost
  FROM landed l LEFT JOIN (SELECT DISTINCT encounter_id, received_at, admit_date, total_cost FROM silver_encounters) s
    ON s.encounter_id = l.encounter_id AND s.received_at = l.received_at),
months AS (
  SELECT admit_month, unnest(range(0, date_diff('month', admit_month, last_month) + 1)) AS months_later
  FROM (SELECT DISTINCT admit_month FROM bills WHERE admit_month IS NOT NULL) AS admitted,
       (SELECT CAST(date_trunc('month', max(received_at)) AS DATE) AS last_month FROM landed) AS latest)
SELECT m.admit_month, CAST(m.months_later AS INTEGER) AS months_later, count(b.encounter_id) AS encounters,
       CAST(sum(b.cost) AS DECIMAL(18, 2)) AS total_cost
FROM (SELECT *, CAST(admit_month AS TIMESTAMP) + to_months(CAST(months_later + 1 AS INTEGER)) AS t FROM months) AS m
LEFT JOIN bills b ON b.admit_month = m.admit_month AND b.received_at < m.t AND (b.replaced_at IS NULL OR b.replaced_at >= m.t)
GROUP BY m.admit_month, m.months_later
