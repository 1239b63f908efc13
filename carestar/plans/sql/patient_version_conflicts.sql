SELECT patient_id, count(DISTINCT (first_name, last_name, dob, gender, zip)) AS versions,
       count(*) AS rows, min(received_at) AS first_received, max(received_at) AS last_received
FROM silver_patients GROUP BY patient_id
HAVING count(DISTINCT (first_name, last_name, dob, gender, zip)) >= 2
