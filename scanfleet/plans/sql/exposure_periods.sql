-- Unbroken runs of scans of an image and tag that have a finding.
WITH n AS (SELECT id, image_name, image_tag, created_at,
    row_number() OVER w AS n, lead(created_at) OVER w AS next_at
  FROM scan_store WINDOW w AS (PARTITION BY image_name, image_tag ORDER BY created_at, id)),
f AS (SELECT l.scan_id, c.cve_id, c.pkg_name FROM scan_links l JOIN vuln_catalog c ON c.id = l.vulnerability_id
  UNION SELECT scan_id, cve_id, pkg_name FROM legacy_findings),
s AS (SELECT n.*, f.cve_id, f.pkg_name,
    lag(n.n) OVER (PARTITION BY image_name, image_tag, cve_id, pkg_name ORDER BY n.n) AS previous
  FROM f JOIN n ON n.id = f.scan_id),
r AS (SELECT *, count(*) FILTER (previous IS NULL OR previous <> n - 1)
    OVER (PARTITION BY image_name, image_tag, cve_id, pkg_name ORDER BY n) AS run FROM s)
SELECT image_name, image_tag, cve_id, pkg_name, arg_min(id, n) AS first_scan_id, min(created_at) AS first_seen,
       max(created_at) AS last_seen, arg_max_null(next_at, n) AS resolved_at, count(*) AS scans
FROM r GROUP BY image_name, image_tag, cve_id, pkg_name, run
