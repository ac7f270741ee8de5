-- Scans both too old and beyond the newest 5 of their image.
SELECT id, image_name, image_tag, created_at, row_number() OVER (PARTITION BY image_name ORDER BY created_at DESC, id DESC) AS rank_in_image, (row_number() OVER (PARTITION BY image_name ORDER BY created_at DESC, id DESC) > 5 AND created_at < TIMESTAMPTZ '2026-01-31 00:00:00+00') AS deleted FROM scan_store
