SELECT config_id,
    count(*) FILTER (pending) AS pending_files,
    coalesce(sum(size_bytes) FILTER (pending), 0)::bigint AS pending_bytes,
    count(*) FILTER (pending AND modified_at < TIMESTAMPTZ '2025-03-04 00:00:00+00') AS overdue_files,
    min(modified_at) FILTER (pending) AS oldest_pending_at,
    count(*) FILTER (NOT pending) AS leftover_files
FROM feeds LEFT JOIN claimed USING (config_id)
WHERE feeds.is_active
GROUP BY config_id
