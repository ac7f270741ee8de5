-- The CVEs present in the most current images.
WITH cur AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY image_name, image_tag ORDER BY created_at DESC, id DESC) AS rn
  FROM scan_store) WHERE rn = 1),
g AS (
  SELECT c.cve_id, l.severity, count(DISTINCT s.image_name) AS image_count,
         max(l.title) AS title, bool_or(l.fixed_version <> '') AS fixable
  FROM scan_links l JOIN cur s ON l.scan_id = s.id JOIN vuln_catalog c ON c.id = l.vulnerability_id
  
  GROUP BY c.cve_id, l.severity)
SELECT cve_id, severity, title, CAST(image_count AS BIGINT) AS image_count, fixable,
       CAST(row_number() OVER (ORDER BY image_count DESC, cve_id, severity) AS INTEGER) AS position
FROM g ORDER BY position LIMIT 10
