-- Newest scan per (image, tag, UTC day).
SELECT id, image_name, image_tag, image_digest, scan_result, created_at, vuln_critical, vuln_high, vuln_medium, vuln_low, vuln_unknown, bucket FROM (
  SELECT *, row_number() OVER (PARTITION BY image_name, image_tag, bucket ORDER BY created_at DESC, id DESC) AS rn
  FROM (SELECT *, CAST(date_trunc('day', created_at AT TIME ZONE 'UTC') AS TIMESTAMP) AS bucket FROM scan_store))
WHERE rn = 1
