-- One image's scans inside the report range.
SELECT id, image_name, image_tag, image_digest, scan_result, created_at, vuln_critical, vuln_high, vuln_medium, vuln_low, vuln_unknown FROM scan_store WHERE image_name = 'registry.build.test/platform/runtime-base' AND created_at BETWEEN TIMESTAMPTZ '2025-12-01 00:00:00+00' AND TIMESTAMPTZ '2026-01-31 00:00:00+00'
