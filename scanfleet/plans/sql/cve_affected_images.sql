-- Current (image, tag, package) carrying one CVE.
WITH cur AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY image_name, image_tag ORDER BY created_at DESC, id DESC) AS rn
  FROM scan_store) WHERE rn = 1)
SELECT s.image_name, s.image_tag, c.pkg_name, c.pkg_version, l.fixed_version, s.created_at AS scanned_at,
       row_number() OVER (ORDER BY s.image_name, s.image_tag, c.pkg_name, c.pkg_version) AS position
FROM scan_links l JOIN cur s ON l.scan_id = s.id JOIN vuln_catalog c ON c.id = l.vulnerability_id
WHERE c.cve_id = 'CVE-2025-4017' ORDER BY position
