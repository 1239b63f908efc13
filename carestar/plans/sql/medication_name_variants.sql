SELECT lower(trim(med_name, ' ')) AS med_name, count(DISTINCT med_name) AS raw_variants,
       count(*) AS administrations, count(DISTINCT medication_admin_id) AS distinct_ids
FROM medications WHERE med_name IS NOT NULL GROUP BY 1
