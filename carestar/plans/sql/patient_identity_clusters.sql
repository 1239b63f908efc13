WITH ws AS (
  -- Outer white space of any kind: ASCII white space, Unicode space
  -- separators, U+001C-U+001F, U+0085 and U+FEFF.
  SELECT ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30)
         || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194)
         || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201)
         || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) || chr(65279) AS chars),
norm AS (
  SELECT patient_id, lower(trim(first_name, ws.chars)) AS f, lower(trim(last_name, ws.chars)) AS l,
         CAST(dob AS VARCHAR) AS d, trim(zip, ' ') AS z
  FROM silver_patients, ws),
edges AS (
  SELECT DISTINCT patient_id AS id, 'n|' || f || '|' || l || '|' || d AS k FROM norm
  WHERE f IS NOT NULL AND l IS NOT NULL AND d IS NOT NULL
  UNION
  SELECT DISTINCT patient_id, 'z|' || l || '|' || d || '|' || z FROM norm
  WHERE l IS NOT NULL AND d IS NOT NULL AND z IS NOT NULL),
pairs AS (SELECT DISTINCT a.id AS a, b.id AS b FROM edges a JOIN edges b ON a.k = b.k),
reach AS (
  WITH RECURSIVE r(a, b) AS (
    SELECT a, b FROM pairs
    UNION
    SELECT r.a, p.b FROM r JOIN pairs p ON r.b = p.a)
  SELECT a, min(b) AS cluster_id, count(DISTINCT b) AS cluster_size FROM r GROUP BY a)
SELECT a AS patient_id, cluster_id, cluster_size FROM reach WHERE cluster_size >= 2
