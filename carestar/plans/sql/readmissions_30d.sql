SELECT s.encounter_id, s.patient_id, s.admit_date, s.discharge_date,
       min(r.admit_date) IS NOT NULL AS readmitted, min(r.admit_date) AS next_admit_date,
       CAST(date_diff('day', s.discharge_date, min(r.admit_date)) AS INTEGER) AS days_to_readmit
FROM (SELECT DISTINCT encounter_id, patient_id, admit_date, discharge_date FROM silver_encounters) s
LEFT JOIN (SELECT DISTINCT encounter_id, patient_id, admit_date FROM silver_encounters) r
  ON r.patient_id = s.patient_id AND r.encounter_id <> s.encounter_id
 AND r.admit_date BETWEEN s.discharge_date AND s.discharge_date + 30
GROUP BY s.encounter_id, s.patient_id, s.admit_date, s.discharge_date
