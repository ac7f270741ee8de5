-- Seconds since the latest scan of every image and tag.
SELECT image_name, image_tag, max(created_at) AS last_scanned_at,
       CAST(floor(epoch(TIMESTAMPTZ '2026-03-01 00:00:00+00' - max(created_at)::TIMESTAMPTZ)) AS BIGINT) AS age_seconds
FROM scan_store GROUP BY image_name, image_tag
