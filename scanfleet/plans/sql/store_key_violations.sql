-- Rows breaking each key or reference rule.
SELECT 'scan_id_repeated' AS rule, CAST(coalesce(sum(n), 0) AS BIGINT) AS violations FROM (SELECT count(*) AS n FROM scan_store GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'digest_key_repeated', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM scan_store WHERE image_digest <> '' GROUP BY image_name, image_digest HAVING count(*) > 1)
UNION ALL SELECT 'catalog_triple_repeated', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM vuln_catalog GROUP BY cve_id, pkg_name, pkg_version HAVING count(*) > 1)
UNION ALL SELECT 'link_repeated', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM scan_links GROUP BY scan_id, vulnerability_id HAVING count(*) > 1)
UNION ALL SELECT 'link_without_scan', CAST(count(*) AS BIGINT) FROM scan_links WHERE scan_id NOT IN (SELECT id FROM scan_store)
UNION ALL SELECT 'link_without_catalog', CAST(count(*) AS BIGINT) FROM scan_links WHERE vulnerability_id NOT IN (SELECT id FROM vuln_catalog)
