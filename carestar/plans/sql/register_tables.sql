SELECT table_name, CAST(column_count AS INTEGER) AS column_count, row_count FROM (
  SELECT 'dim_patient' AS table_name, 6 AS column_count, (SELECT count(*) FROM dim_patient) AS row_count
  UNION ALL SELECT 'dim_provider', 2, (SELECT count(*) FROM dim_provider)
  UNION ALL SELECT 'dim_diagnosis', 3, (SELECT count(*) FROM dim_diagnosis)
  UNION ALL SELECT 'dim_medication', 3, (SELECT count(*) FROM dim_medication)
  UNION ALL SELECT 'dim_time', 9, (SELECT count(*) FROM dim_time)
  UNION ALL SELECT 'fact_encounter', 10, (SELECT count(*) FROM fact_encounter)
  UNION ALL SELECT 'fact_medication_admin', 8, (SELECT count(*) FROM fact_medication_admin)
) AS t
