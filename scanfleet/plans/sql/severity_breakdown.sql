-- Nonzero current severity totals in long form.
WITH t AS (SELECT CAST(count(*) AS BIGINT) AS total_scans,
       CAST(coalesce(sum(vuln_critical + vuln_high + vuln_medium + vuln_low + vuln_unknown), 0) AS BIGINT) AS total_vulnerabilities,
       CAST(coalesce(sum(vuln_critical), 0) AS BIGINT) AS critical, CAST(coalesce(sum(vuln_high), 0) AS BIGINT) AS high,
       CAST(coalesce(sum(vuln_medium), 0) AS BIGINT) AS medium, CAST(coalesce(sum(vuln_low), 0) AS BIGINT) AS low,
       CAST(coalesce(sum(vuln_unknown), 0) AS BIGINT) AS unknown FROM (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY image_name, image_tag ORDER BY created_at DESC, id DESC) AS rn
  FROM scan_store) WHERE rn = 1)),
u AS (SELECT 'CRITICAL' AS severity, critical AS count, 1 AS r FROM t UNION ALL SELECT 'HIGH', high, 2 FROM t
      UNION ALL SELECT 'MEDIUM', medium, 3 FROM t UNION ALL SELECT 'LOW', low, 4 FROM t UNION ALL SELECT 'UNKNOWN', unknown, 5 FROM t)
SELECT severity, count, CAST(row_number() OVER (ORDER BY r) AS INTEGER) AS position FROM u WHERE count > 0 ORDER BY r
