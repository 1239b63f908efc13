WITH stays AS (
  SELECT encounter_id, any_value(patient_id) AS patient_id, any_value(admit_date) AS a, any_value(discharge_date) AS d
  FROM (SELECT * FROM silver_encounters
        QUALIFY rank() OVER (PARTITION BY encounter_id ORDER BY received_at DESC) = 1)
  GROUP BY encounter_id),
given AS (
  SELECT medication_admin_id, any_value(patient_id) AS patient_id, any_value(admin_time) AS t
  FROM (SELECT * FROM silver_medications
        QUALIFY rank() OVER (PARTITION BY medication_admin_id ORDER BY received_at DESC) = 1)
  GROUP BY medication_admin_id),
events AS (
  SELECT patient_id, CAST(a AS TIMESTAMP) AS event_time, 0 AS r, 'admit' AS event, encounter_id AS event_id FROM stays
  UNION ALL
  SELECT patient_id, CAST(d AS TIMESTAMP), 2, 'discharge', encounter_id FROM stays
  UNION ALL
  SELECT patient_id, t, 1, 'medication', medication_admin_id FROM given
  WHERE patient_id IS NOT NULL AND t IS NOT NULL)
SELECT patient_id, row_number() OVER w AS position, event_time, event, event_id,
       (epoch_us(event_time) - epoch_us(lag(event_time) OVER w)) / 3.6e9 AS hours_since_previous
FROM events
WINDOW w AS (PARTITION BY patient_id ORDER BY event_time, r, event_id)
