-- How long unbroken runs of a finding lasted, per severity, for the fleet and for every image.
WITH n AS (SELECT id, image_name, image_tag, created_at,
    row_number() OVER w AS n, lead(created_at) OVER w AS next_at
  FROM scan_store WINDOW w AS (PARTITION BY image_name, image_tag ORDER BY created_at, id)),
named AS (SELECT l.scan_id, c.cve_id, c.pkg_name, l.severity FROM scan_links l JOIN vuln_catalog c ON c.id = l.vulnerability_id
  UNION ALL SELECT scan_id, cve_id, pkg_name, severity FROM legacy_findings),
f AS (SELECT scan_id, cve_id, pkg_name, min(CASE upper(trim(severity)) WHEN 'CRITICAL' THEN 1 WHEN 'HIGH' THEN 2
    WHEN 'MEDIUM' THEN 3 WHEN 'LOW' THEN 4 ELSE 5 END) AS rank FROM named GROUP BY ALL),
s AS (SELECT n.*, f.cve_id, f.pkg_name, f.rank,
    lag(n.n) OVER (PARTITION BY image_name, image_tag, cve_id, pkg_name ORDER BY n.n) AS previous
  FROM f JOIN n ON n.id = f.scan_id),
r AS (SELECT *, count(*) FILTER (previous IS NULL OR previous <> n - 1)
    OVER (PARTITION BY image_name, image_tag, cve_id, pkg_name ORDER BY n) AS run FROM s),
runs AS (SELECT image_name, min(rank) AS rank,
    epoch_us(arg_max_null(next_at, n)) - epoch_us(min(created_at)) AS micros
  FROM r GROUP BY image_name, image_tag, cve_id, pkg_name, run),
scoped AS (SELECT 'fleet' AS scope, '' AS image_name, rank, micros FROM runs
  UNION ALL SELECT 'image', image_name, rank, micros FROM runs)
SELECT scope, image_name, ['CRITICAL', 'HIGH', 'MEDIUM', 'LOW', 'UNKNOWN'][rank] AS severity,
       count(micros) AS resolved, count(*) - count(micros) AS still_open,
       sum(micros)::DOUBLE / nullif(count(micros), 0) / 1000000 AS mean_seconds, median(micros) / 1000000 AS median_seconds
FROM scoped GROUP BY scope, image_name, rank
