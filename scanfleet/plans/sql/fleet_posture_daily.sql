-- Per day, the stored counts of each image and tag's latest scan so far.
WITH d AS (SELECT unnest(generate_series(min(created_at::DATE), max(created_at::DATE), INTERVAL 1 DAY))::DATE AS day
  FROM scan_store),
s AS (SELECT d.day, scan_store.*,
    row_number() OVER (PARTITION BY d.day, image_name, image_tag ORDER BY created_at DESC, id DESC) AS rn
  FROM d JOIN scan_store ON created_at::DATE <= d.day)
SELECT day, count(*) AS total_scans,
       sum(vuln_critical + vuln_high + vuln_medium + vuln_low + vuln_unknown)::BIGINT AS total_vulnerabilities,
       sum(vuln_critical)::BIGINT AS critical, sum(vuln_high)::BIGINT AS high, sum(vuln_medium)::BIGINT AS medium,
       sum(vuln_low)::BIGINT AS low, sum(vuln_unknown)::BIGINT AS unknown
FROM s WHERE rn = 1 GROUP BY day
