WITH given AS (
  SELECT DISTINCT encounter_id, lower(trim(med_name, ' ')) AS drug, admin_time AS t
  FROM (SELECT * FROM silver_medications
        QUALIFY rank() OVER (PARTITION BY medication_admin_id ORDER BY received_at DESC) = 1)
  WHERE encounter_id IS NOT NULL AND med_name IS NOT NULL AND admin_time IS NOT NULL),
per_drug AS (SELECT drug, count(DISTINCT encounter_id) AS n FROM given GROUP BY drug),
pairs AS (
  SELECT a.drug AS drug_a, b.drug AS drug_b, count(DISTINCT a.encounter_id) AS stays
  FROM given a JOIN given b ON a.encounter_id = b.encounter_id AND a.drug < b.drug
       AND abs(epoch_us(a.t) - epoch_us(b.t)) <= 86400000000
  GROUP BY a.drug, b.drug)
SELECT drug_a, drug_b, stays, x.n AS stays_a, y.n AS stays_b,
       CAST(stays AS DOUBLE) * (SELECT count(DISTINCT encounter_id) FROM given) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs JOIN per_drug x ON x.drug = drug_a JOIN per_drug y ON y.drug = drug_b
