WITH persons AS (
  SELECT DISTINCT p.patient_id, coalesce(c.cluster_id, p.patient_id) AS person_id
  FROM silver_patients p LEFT JOIN patient_identity_clusters c ON c.patient_id = p.patient_id),
deliveries AS (SELECT m.person_id, p.* FROM silver_patients p JOIN persons m ON m.patient_id = p.patient_id),
best AS (
  SELECT person_id, count(DISTINCT patient_id) AS patient_ids,
         first(first_name ORDER BY received_at DESC, first_name) FILTER (first_name IS NOT NULL) AS first_name,
         first(last_name ORDER BY received_at DESC, last_name) FILTER (last_name IS NOT NULL) AS last_name,
         first(gender ORDER BY received_at DESC, gender) FILTER (gender IS NOT NULL) AS gender,
         first(dob ORDER BY received_at DESC, dob) FILTER (dob IS NOT NULL) AS dob,
         first(zip ORDER BY received_at DESC, zip) FILTER (zip IS NOT NULL) AS zip
  FROM deliveries GROUP BY person_id),
stays AS (
  SELECT m.person_id, count(DISTINCT e.encounter_id) AS encounters, min(e.admit_date) AS first_admit,
         max(e.admit_date) AS last_admit
  FROM silver_encounters e JOIN persons m ON m.patient_id = e.patient_id GROUP BY m.person_id)
SELECT b.*, coalesce(s.encounters, 0) AS encounters, s.first_admit, s.last_admit
FROM best b LEFT JOIN stays s ON s.person_id = b.person_id
