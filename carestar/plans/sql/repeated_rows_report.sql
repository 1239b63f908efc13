SELECT 'patients' AS feed, (SELECT count(*) FROM patients) AS rows, count(*) AS distinct_rows,
       (SELECT count(*) FROM patients) - count(*) AS exact_copies, count(DISTINCT patient_id) AS distinct_ids,
       (SELECT count(*) FROM (SELECT patient_id FROM (SELECT DISTINCT * FROM patients) GROUP BY patient_id HAVING count(*) >= 2)) AS repeated_ids
FROM (SELECT DISTINCT * FROM patients) AS d
UNION ALL
SELECT 'encounters', (SELECT count(*) FROM encounters), count(*), (SELECT count(*) FROM encounters) - count(*),
       count(DISTINCT encounter_id),
       (SELECT count(*) FROM (SELECT encounter_id FROM (SELECT DISTINCT * FROM encounters) GROUP BY encounter_id HAVING count(*) >= 2))
FROM (SELECT DISTINCT * FROM encounters) AS d
UNION ALL
SELECT 'medications', (SELECT count(*) FROM medications), count(*), (SELECT count(*) FROM medications) - count(*),
       count(DISTINCT medication_admin_id),
       (SELECT count(*) FROM (SELECT medication_admin_id FROM (SELECT DISTINCT * FROM medications) GROUP BY medication_admin_id HAVING count(*) >= 2))
FROM (SELECT DISTINCT * FROM medications) AS d
