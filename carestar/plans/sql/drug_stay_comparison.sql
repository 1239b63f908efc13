WITH stays AS (
  SELECT s.encounter_id, s.length_of_stay AS days, upper(trim(s.diagnosis_code, ' ')) AS code, p.gender,
         floor((year(s.admit_date) - year(p.dob)) / 10) AS decade
  FROM (SELECT * FROM silver_encounters
        QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY received_at DESC) = 1) AS s
  LEFT JOIN dim_patient p ON p.patient_id = s.patient_id),
given AS (
  SELECT DISTINCT encounter_id, lower(trim(med_name, ' ')) AS drug
  FROM (SELECT * FROM silver_medications
        QUALIFY row_number() OVER (PARTITION BY medication_admin_id ORDER BY received_at DESC) = 1)
  WHERE med_name IS NOT NULL),
had AS (SELECT drug, stays.* FROM given JOIN stays USING (encounter_id)),
compared AS (
  SELECT h.drug, h.encounter_id, any_value(h.days) AS days, avg(o.days) AS others
  FROM had h LEFT JOIN stays o
    ON o.code IS NOT DISTINCT FROM h.code AND o.gender IS NOT DISTINCT FROM h.gender AND o.decade IS NOT DISTINCT FROM h.decade
       AND NOT EXISTS (FROM given g WHERE g.encounter_id = o.encounter_id AND g.drug = h.drug)
  GROUP BY h.drug, h.encounter_id)
SELECT drug, count(*) AS stays, count(others) AS compared_stays,
       avg(days) FILTER (WHERE others IS NOT NULL) AS days_with, avg(others) AS days_without
FROM compared GROUP BY drug
