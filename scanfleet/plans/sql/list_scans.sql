-- The 100 newest scans.
SELECT id, image_name, image_tag, image_digest, scan_result, created_at, vuln_critical, vuln_high, vuln_medium, vuln_low, vuln_unknown, row_number() OVER (ORDER BY created_at DESC, id DESC) AS position FROM scan_store ORDER BY position LIMIT 100
