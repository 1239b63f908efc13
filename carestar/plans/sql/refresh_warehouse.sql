SELECT 'silver_patients' AS table_name, (SELECT count(*) FROM silver_patients) AS row_count
UNION ALL SELECT 'silver_encounters', (SELECT count(*) FROM silver_encounters)
UNION ALL SELECT 'silver_medications', (SELECT count(*) FROM silver_medications)
UNION ALL SELECT 'dim_patient', (SELECT count(*) FROM dim_patient)
UNION ALL SELECT 'dim_provider', (SELECT count(*) FROM dim_provider)
UNION ALL SELECT 'dim_diagnosis', (SELECT count(*) FROM dim_diagnosis)
UNION ALL SELECT 'dim_medication', (SELECT count(*) FROM dim_medication)
UNION ALL SELECT 'dim_time', (SELECT count(*) FROM dim_time)
UNION ALL SELECT 'fact_encounter', (SELECT count(*) FROM fact_encounter)
UNION ALL SELECT 'fact_medication_admin', (SELECT count(*) FROM fact_medication_admin)
