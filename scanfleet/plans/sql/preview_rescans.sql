-- Current scans against the newest scan of any image that has the same package version's findings.
WITH named AS (SELECT l.scan_id, c.cve_id, c.pkg_name, c.pkg_version, upper(trim(l.severity)) AS severity, l.fixed_version
    FROM scan_links l JOIN vuln_catalog c ON c.id = l.vulnerability_id
  UNION ALL SELECT scan_id, cve_id, pkg_name, pkg_version, upper(trim(severity)), fixed_version FROM legacy_findings),
f AS (SELECT n.*, s.created_at, s.image_name, s.image_tag FROM named n JOIN scan_store s ON s.id = n.scan_id
  QUALIFY row_number() OVER (PARTITION BY scan_id, cve_id, pkg_name, pkg_version
    ORDER BY severity DESC, fixed_version DESC) = 1),
known AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY cve_id, pkg_name, pkg_version
    ORDER BY created_at DESC, scan_id DESC) = 1),
now AS (SELECT id FROM scan_store QUALIFY row_number() OVER (PARTITION BY image_name, image_tag
    ORDER BY created_at DESC, id DESC) = 1),
own AS (SELECT f.* FROM f JOIN now ON now.id = f.scan_id),
packages AS (SELECT DISTINCT scan_id, created_at, image_name, image_tag, pkg_name, pkg_version FROM own WHERE pkg_version <> '')
SELECT o.scan_id, o.image_name, o.image_tag, k.cve_id, k.pkg_name, k.pkg_version, 'changed' AS change, k.severity,
       k.fixed_version, k.created_at AS known_at, o.severity AS old_severity, o.fixed_version AS old_fixed_version
FROM own o JOIN known k USING (cve_id, pkg_name, pkg_version)
WHERE (k.created_at, k.scan_id) > (o.created_at, o.scan_id)
  AND (k.severity <> o.severity OR k.fixed_version <> o.fixed_version)
UNION ALL
SELECT p.scan_id, p.image_name, p.image_tag, k.cve_id, k.pkg_name, k.pkg_version, 'added', k.severity,
       k.fixed_version, k.created_at, NULL, NULL
FROM packages p JOIN known k USING (pkg_name, pkg_version)
WHERE (k.created_at, k.scan_id) > (p.created_at, p.scan_id)
  AND NOT EXISTS (SELECT 1 FROM own o WHERE o.scan_id = p.scan_id AND o.cve_id = k.cve_id AND o.pkg_name = k.pkg_name)
