SELECT medication_admin_id, encounter_id, admin_time, received_at,
       (epoch_us(received_at) - epoch_us(admin_time)) / 3600000000.0 AS lateness_hours
FROM silver_medications
WHERE admin_time IS NOT NULL AND received_at > admin_time + INTERVAL 24 HOURS
