-- Current findings that an upgrade of each package version would clear.
WITH cur AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY image_name, image_tag ORDER BY created_at DESC, id DESC) AS rn
  FROM scan_store) WHERE rn = 1)
SELECT c.pkg_name, c.pkg_version, count(*) FILTER (l.fixed_version <> '') AS fixable,
       count(*) FILTER (l.fixed_version <> '' AND l.severity = 'CRITICAL') AS critical,
       count(*) FILTER (l.fixed_version <> '' AND l.severity = 'HIGH') AS high,
       count(DISTINCT c.cve_id) FILTER (l.fixed_version <> '') AS cves,
       count(DISTINCT cur.image_name) FILTER (l.fixed_version <> '') AS images,
       list_sort(list(DISTINCT l.fixed_version) FILTER (l.fixed_version <> '')) AS fixed_versions,
       count(*) FILTER (l.fixed_version = '') AS not_fixable
FROM scan_links l JOIN cur ON cur.id = l.scan_id JOIN vuln_catalog c ON c.id = l.vulnerability_id
GROUP BY c.pkg_name, c.pkg_version HAVING count(*) FILTER (l.fixed_version <> '') > 0
