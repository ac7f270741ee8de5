-- Per image over its current tags: tag counts, severity sums, newest scan; worst first.
WITH cur AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY image_name, image_tag ORDER BY created_at DESC, id DESC) AS rn
  FROM scan_store) WHERE rn = 1),
g AS (
  SELECT image_name, count(*) AS tags, count(*) FILTER (WHERE vuln_critical > 0) AS tags_with_critical,
         count(*) FILTER (WHERE vuln_high > 0) AS tags_with_high,
         sum(vuln_critical) AS critical, sum(vuln_high) AS high, sum(vuln_medium) AS medium,
         sum(vuln_low) AS low, sum(vuln_unknown) AS unknown, max(created_at) AS latest_scan_at
  FROM cur GROUP BY image_name)
SELECT image_name, CAST(tags AS BIGINT) AS tags, CAST(tags_with_critical AS BIGINT) AS tags_with_critical,
       CAST(tags_with_high AS BIGINT) AS tags_with_high, CAST(critical AS BIGINT) AS critical,
       CAST(high AS BIGINT) AS high, CAST(medium AS BIGINT) AS medium, CAST(low AS BIGINT) AS low,
       CAST(unknown AS BIGINT) AS unknown, latest_scan_at,
       row_number() OVER (ORDER BY critical DESC, high DESC, image_name) AS position
FROM g ORDER BY position
