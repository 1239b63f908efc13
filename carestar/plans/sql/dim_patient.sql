SELECT patient_id, gender, dob, zip, CAST(2026 - year(dob) AS INTEGER) AS age,
       CAST(row_number() OVER (ORDER BY patient_id) - 1 AS BIGINT) AS patient_key
FROM (
  SELECT patient_id, gender, dob, zip,
         row_number() OVER (PARTITION BY patient_id
                            ORDER BY dob NULLS LAST, gender NULLS LAST, zip NULLS LAST) AS pick
  FROM silver_patients
) AS ranked
WHERE pick = 1
