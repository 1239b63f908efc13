SELECT patient_id, first_name, last_name, dob, gender, zip, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY received_at DESC) AS pick
      FROM silver_patients) AS ranked
WHERE pick = 1
