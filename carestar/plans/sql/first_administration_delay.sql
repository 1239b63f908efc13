SELECT e.encounter_id, CAST(e.admit AS TIMESTAMP) AS admitted_at, m.first_given,
       (epoch_us(m.first_given) - epoch_us(CAST(e.admit AS TIMESTAMP))) / 3600000000.0 AS delay_hours
FROM (SELECT encounter_id, min(admit_date) AS admit FROM silver_encounters GROUP BY encounter_id) e
JOIN (SELECT encounter_id, min(admin_time) AS first_given FROM silver_medications
      WHERE admin_time IS NOT NULL GROUP BY encounter_id) m ON e.encounter_id = m.encounter_id
