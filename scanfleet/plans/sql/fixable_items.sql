-- Current findings with a fix, most severe first.
WITH cur AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY image_name, image_tag ORDER BY created_at DESC, id DESC) AS rn
  FROM scan_store) WHERE rn = 1)
SELECT c.cve_id, c.pkg_name, c.pkg_version, l.fixed_version, l.severity, l.title, s.image_name, s.image_tag,
       row_number() OVER (ORDER BY CASE l.severity WHEN 'CRITICAL' THEN 1 WHEN 'HIGH' THEN 2 WHEN 'MEDIUM' THEN 3 WHEN 'LOW' THEN 4 ELSE 5 END,
                          c.cve_id, s.image_name, s.image_tag, c.pkg_name, c.pkg_version) AS position
FROM scan_links l JOIN cur s ON l.scan_id = s.id JOIN vuln_catalog c ON c.id = l.vulnerability_id
WHERE l.fixed_version <> '' ORDER BY position
