WITH obs AS (SELECT DISTINCT patient_id, received_at, gender, dob, zip FROM silver_patients),
     marked AS (SELECT *, lag((gender, dob, zip)) OVER (PARTITION BY patient_id ORDER BY received_at) AS prev
                FROM obs),
     firsts AS (SELECT patient_id, gender, dob, zip, received_at AS valid_from FROM marked
                WHERE prev IS NULL OR prev IS DISTINCT FROM (gender, dob, zip))
SELECT patient_id, CAST(row_number() OVER w AS INTEGER) AS version, gender, dob, zip, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM firsts WINDOW w AS (PARTITION BY patient_id ORDER BY valid_from)
