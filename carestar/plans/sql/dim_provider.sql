SELECT provider_id, CAST(row_number() OVER (ORDER BY provider_id NULLS FIRST) - 1 AS BIGINT) AS provider_key
FROM (SELECT DISTINCT provider_id FROM silver_encounters) AS p
