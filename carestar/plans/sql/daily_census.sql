WITH stays AS (SELECT DISTINCT encounter_id, admit_date, discharge_date FROM silver_encounters),
     days AS (SELECT CAST(d AS DATE) AS date FROM (SELECT min(admit_date) AS lo, max(discharge_date) AS hi
              FROM silver_encounters) b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d))
SELECT days.date,
       (SELECT count(*) FROM stays WHERE stays.admit_date <= days.date AND days.date < stays.discharge_date) AS census,
       (SELECT count(*) FROM stays WHERE stays.admit_date = days.date) AS admissions
FROM days
