-- Catalog entries no link points to.
SELECT * FROM vuln_catalog WHERE id NOT IN (SELECT vulnerability_id FROM scan_links)
