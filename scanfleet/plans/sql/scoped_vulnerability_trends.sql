-- Severity totals per week over the last scan of each (image, tag) in the week.
WITH b AS (SELECT *, CAST(date_trunc('week', created_at AT TIME ZONE 'UTC') AS TIMESTAMP) AS bucket FROM (SELECT * FROM scan_store WHERE image_name = 'registry.build.test/platform/runtime-base' AND created_at BETWEEN TIMESTAMPTZ '2025-12-01 00:00:00+00' AND TIMESTAMPTZ '2026-01-31 00:00:00+00')),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY image_name, image_tag, bucket ORDER BY created_at DESC, id DESC) AS rn FROM b) WHERE rn = 1),
s AS (SELECT bucket, sum(vuln_critical) AS c, sum(vuln_high) AS h, sum(vuln_medium) AS m, sum(vuln_low) AS l, sum(vuln_unknown) AS u FROM k GROUP BY bucket),
long AS (SELECT bucket, 'CRITICAL' AS severity, c AS count FROM s UNION ALL SELECT bucket, 'HIGH', h FROM s
         UNION ALL SELECT bucket, 'MEDIUM', m FROM s UNION ALL SELECT bucket, 'LOW', l FROM s UNION ALL SELECT bucket, 'UNKNOWN', u FROM s)
SELECT bucket, severity, CAST(count AS BIGINT) AS count FROM long WHERE count > 0 ORDER BY bucket, severity
