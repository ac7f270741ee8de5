-- Current fixable findings by severity and age: since when every scan of the image and tag has had them.
WITH n AS (SELECT id, image_name, image_tag, created_at,
    row_number() OVER (PARTITION BY image_name, image_tag ORDER BY created_at DESC, id DESC) AS back FROM scan_store),
f AS (SELECT l.scan_id, c.cve_id, c.pkg_name FROM scan_links l JOIN vuln_catalog c ON c.id = l.vulnerability_id
  UNION SELECT scan_id, cve_id, pkg_name FROM legacy_findings),
s AS (SELECT n.*, f.cve_id, f.pkg_name,
    row_number() OVER (PARTITION BY image_name, image_tag, cve_id, pkg_name ORDER BY back) AS nth
  FROM f JOIN n ON n.id = f.scan_id),
since AS (SELECT image_name, image_tag, cve_id, pkg_name, min(created_at) AS first_seen
  FROM s WHERE nth = back GROUP BY ALL),
items AS (SELECT l.severity, since.first_seen,
    epoch(TIMESTAMPTZ '2026-03-01 00:00:00+00' - since.first_seen::TIMESTAMPTZ) / 86400 AS days
  FROM scan_links l JOIN n ON n.id = l.scan_id AND n.back = 1 JOIN vuln_catalog c ON c.id = l.vulnerability_id
  JOIN since ON (since.image_name, since.image_tag, since.cve_id, since.pkg_name)
    = (n.image_name, n.image_tag, c.cve_id, c.pkg_name)
  WHERE l.fixed_version <> '')
SELECT severity, CASE WHEN days < 30 THEN '0-29' WHEN days < 60 THEN '30-59' WHEN days < 90 THEN '60-89' ELSE '90+' END
         AS age_bucket, count(*) AS findings, min(first_seen) AS oldest_since
FROM items GROUP BY 1, 2
