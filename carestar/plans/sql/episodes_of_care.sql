WITH stays AS (SELECT DISTINCT encounter_id, patient_id, admit_date, discharge_date FROM silver_encounters),
     marked AS (
       SELECT *, CASE WHEN max(discharge_date) OVER (PARTITION BY patient_id ORDER BY admit_date, discharge_date, encounter_id
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1 >= admit_date
                      THEN 0 ELSE 1 END AS new_ep
       FROM stays),
     numbered AS (
       SELECT *, sum(new_ep) OVER (PARTITION BY patient_id ORDER BY admit_date, discharge_date, encounter_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep
       FROM marked)
SELECT patient_id, min(admit_date) AS episode_start, max(discharge_date) AS episode_end,
       count(*) AS stays, count(DISTINCT encounter_id) AS encounters
FROM numbered GROUP BY patient_id, ep
