-- Scans 51 to 75, newest first.
SELECT * FROM (SELECT id, image_name, image_tag, image_digest, scan_result, created_at, vuln_critical, vuln_high, vuln_medium, vuln_low, vuln_unknown, row_number() OVER (ORDER BY created_at DESC, id DESC) AS position FROM scan_store) WHERE position BETWEEN 51 AND 75 ORDER BY position
