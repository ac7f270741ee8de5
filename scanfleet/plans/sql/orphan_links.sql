-- Links whose scan is gone.
SELECT * FROM scan_links WHERE scan_id NOT IN (SELECT id FROM scan_store)
