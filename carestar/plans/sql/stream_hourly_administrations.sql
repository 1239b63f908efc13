SELECT date_trunc('hour', admin_time) AS window_start,
       date_trunc('hour', admin_time) + INTERVAL 1 HOUR AS window_end,
       lower(trim(route, ' ')) AS route, count(*) AS administrations
FROM (SELECT *, row_number() OVER (PARTITION BY medication_admin_id ORDER BY received_at) AS pick
      FROM silver_medications) AS first_copy
WHERE pick = 1 AND admin_time IS NOT NULL AND received_at <= admin_time + INTERVAL 24 HOURS
GROUP BY 1, 2, 3
