SELECT check_name, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 'patient_key_unique' AS check_name,
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_patient GROUP BY patient_key HAVING count(*) > 1)) AS violations
  UNION ALL SELECT 'provider_key_unique', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_provider GROUP BY provider_key HAVING count(*) > 1))
  UNION ALL SELECT 'diagnosis_key_unique', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_diagnosis GROUP BY diagnosis_key HAVING count(*) > 1))
  UNION ALL SELECT 'medication_key_unique', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_medication GROUP BY medication_key HAVING count(*) > 1))
  UNION ALL SELECT 'date_key_unique', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_time GROUP BY date_key HAVING count(*) > 1))
  UNION ALL SELECT 'fact_encounter_patient_key', (SELECT count(*) FROM fact_encounter WHERE patient_key IS NOT NULL AND patient_key NOT IN (SELECT patient_key FROM dim_patient))
  UNION ALL SELECT 'fact_encounter_provider_key', (SELECT count(*) FROM fact_encounter WHERE provider_key IS NOT NULL AND provider_key NOT IN (SELECT provider_key FROM dim_provider))
  UNION ALL SELECT 'fact_encounter_admit_date_key', (SELECT count(*) FROM fact_encounter WHERE admit_date_key IS NOT NULL AND admit_date_key NOT IN (SELECT date_key FROM dim_time))
  UNION ALL SELECT 'fact_encounter_discharge_date_key', (SELECT count(*) FROM fact_encounter WHERE discharge_date_key IS NOT NULL AND discharge_date_key NOT IN (SELECT date_key FROM dim_time))
  UNION ALL SELECT 'fact_medication_admin_patient_key', (SELECT count(*) FROM fact_medication_admin WHERE patient_key IS NOT NULL AND patient_key NOT IN (SELECT patient_key FROM dim_patient))
  UNION ALL SELECT 'fact_medication_admin_med_key', (SELECT count(*) FROM fact_medication_admin WHERE med_key IS NOT NULL AND med_key NOT IN (SELECT medication_key FROM dim_medication))
  UNION ALL SELECT 'fact_medication_admin_admin_date_key', (SELECT count(*) FROM fact_medication_admin WHERE admin_date_key IS NOT NULL AND admin_date_key NOT IN (SELECT date_key FROM dim_time))
  UNION ALL SELECT 'fact_encounter_rows', abs((SELECT count(*) FROM fact_encounter) - (SELECT count(*) FROM silver_encounters))
) AS checks
