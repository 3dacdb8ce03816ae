WITH kinds AS (
    SELECT *, CASE WHEN folder IN (SELECT error_folder FROM feeds) THEN 'ERROR'
                   WHEN folder IN (SELECT archive_folder FROM feeds) THEN 'ARCHIVE' ELSE 'UNKNOWN' END AS folder_kind
    FROM moved
), aged AS (
    SELECT *, (moved_at < DATE '2025-03-06' - CASE folder_kind WHEN 'ARCHIVE' THEN 30 WHEN 'ERROR' THEN 45 END) IS TRUE AS expired
    FROM kinds
)
SELECT folder, folder_kind,
    count(*) FILTER (expired) AS files_expired, coalesce(sum(size_bytes) FILTER (expired), 0)::bigint AS bytes_expired,
    count(*) FILTER (NOT expired) AS files_kept, coalesce(sum(size_bytes) FILTER (NOT expired), 0)::bigint AS bytes_kept,
    min(moved_at) FILTER (NOT expired) AT TIME ZONE 'UTC' AS oldest_kept
FROM aged GROUP BY folder, folder_kind
