-- Links of current scans with and without a fixed version.
WITH cur AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY image_name, image_tag ORDER BY created_at DESC, id DESC) AS rn
  FROM scan_store) WHERE rn = 1),
a AS (SELECT count(*) AS total, count(*) FILTER (WHERE fixed_version <> '') AS fixable
      FROM scan_links WHERE scan_id IN (SELECT id FROM cur))
SELECT CAST(total AS BIGINT) AS total_vulns, CAST(fixable AS BIGINT) AS fixable, CAST(total - fixable AS BIGINT) AS not_fixable,
       CASE WHEN total = 0 THEN 0.0 ELSE CAST(fixable AS DOUBLE) / total * 100 END AS fixable_pct FROM a
