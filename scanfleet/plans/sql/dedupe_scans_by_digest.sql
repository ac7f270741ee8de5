-- Newest scan per (image, non-empty digest); scans without digest stay.
SELECT id, image_name, image_tag, image_digest, scan_result, created_at, vuln_critical, vuln_high, vuln_medium, vuln_low, vuln_unknown FROM (
  SELECT *, row_number() OVER (PARTITION BY image_name, image_digest, CASE WHEN image_digest = '' THEN id END
                               ORDER BY created_at DESC, id DESC) AS rn FROM scan_store) WHERE rn = 1
