SELECT patient_id,
       trim(first_name, ' ') AS first_name,
       trim(last_name, ' ') AS last_name,
       CASE WHEN regexp_full_match(dob, '\d{4}-\d{2}-\d{2}') THEN try_cast(dob AS DATE) END AS dob,
       gender, zip,
       timezone('UTC', received_at) AS received_at,
       TIMESTAMP '2026-01-15 00:00:00' AS ingested_at
FROM patients
