-- Links that survive the combined retention policy.
WITH d AS (SELECT id FROM (SELECT id, created_at, row_number() OVER (PARTITION BY image_name ORDER BY created_at DESC, id DESC) AS rn FROM scan_store) WHERE rn > 5 AND created_at < TIMESTAMPTZ '2026-01-31 00:00:00+00')
SELECT scan_id, vulnerability_id, severity, fixed_version, title FROM scan_links WHERE scan_id NOT IN (SELECT id FROM d)
