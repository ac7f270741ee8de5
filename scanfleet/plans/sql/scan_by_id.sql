-- The newest scan, by its id.
SELECT id, image_name, image_tag, image_digest, scan_result, created_at, vuln_critical, vuln_high, vuln_medium, vuln_low, vuln_unknown FROM scan_store ORDER BY created_at DESC, id DESC LIMIT 1
