-- Newest scan per (image, tag).
SELECT id, image_name, image_tag, image_digest, scan_result, created_at, vuln_critical, vuln_high, vuln_medium, vuln_low, vuln_unknown FROM (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY image_name, image_tag ORDER BY created_at DESC, id DESC) AS rn
  FROM scan_store) WHERE rn = 1)
