WITH events AS (
  SELECT 'encounters' AS feed, timezone('UTC', received_at) AS landed,
         CAST(CASE WHEN o.y <> '' THEN try_cast(o.y || '-' || lpad(coalesce(nullif(o.m, ''), '1'), 2, '0')
              || '-' || lpad(coalesce(nullif(o.d, ''), '1'), 2, '0') AS DATE) END AS TIMESTAMP) AS happened
  FROM (SELECT received_at, regexp_extract(regexp_replace(discharge_date, '^\s+|\s+$', '', 'g'),
               '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?$', ['y', 'm', 'd']) AS o
        FROM encounters) AS raw
  UNION ALL
  SELECT 'medications', received_at, admin_time FROM silver_medications),
lags AS (
  SELECT feed, CAST(year(landed) AS INTEGER) AS year, CAST(month(landed) AS INTEGER) AS month,
         (epoch_us(landed) - epoch_us(happened)) / 3.6e9 AS hours
  FROM events)
SELECT feed, year, month, count(*) AS rows, count(hours) AS timed,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.95) AS p95_hours
FROM lags GROUP BY feed, year, month
