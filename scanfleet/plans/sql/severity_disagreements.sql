-- Catalog entries that current scans report with more than one severity.
WITH cur AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY image_name, image_tag ORDER BY created_at DESC, id DESC) AS rn
  FROM scan_store) WHERE rn = 1),
s AS (SELECT l.vulnerability_id, l.severity, count(*) AS n FROM scan_links l JOIN cur ON l.scan_id = cur.id
      GROUP BY l.vulnerability_id, l.severity),
v AS (SELECT vulnerability_id, count(*) AS severity_count, sum(n) AS scans, list_sort(list(severity)) AS severities
      FROM s GROUP BY vulnerability_id HAVING count(*) > 1)
SELECT v.vulnerability_id, c.cve_id, c.pkg_name, c.pkg_version, CAST(v.severity_count AS BIGINT) AS severity_count,
       v.severities, CAST(v.scans AS BIGINT) AS scans
FROM v JOIN vuln_catalog c ON c.id = v.vulnerability_id
