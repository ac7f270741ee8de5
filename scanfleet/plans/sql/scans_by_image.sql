-- One image's scans, newest first.
SELECT id, image_name, image_tag, image_digest, scan_result, created_at, vuln_critical, vuln_high, vuln_medium, vuln_low, vuln_unknown, row_number() OVER (ORDER BY created_at DESC, id DESC) AS position FROM scan_store WHERE image_name = 'registry.build.test/platform/runtime-base' ORDER BY position
