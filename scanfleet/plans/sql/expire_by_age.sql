-- Scans older than the retention cutoff.
SELECT id, image_name, image_tag, created_at, row_number() OVER (PARTITION BY image_name ORDER BY created_at DESC, id DESC) AS rank_in_image, created_at < TIMESTAMPTZ '2026-01-31 00:00:00+00' AS deleted FROM scan_store
