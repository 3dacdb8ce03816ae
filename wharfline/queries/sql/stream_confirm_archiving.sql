SELECT audit_id, config_id, audit.source_path, file_path AS archive_file,
    floor((epoch_us(moved_at) - epoch_us(modified_at)) / 1e6)::bigint AS wait_seconds
FROM audit
LEFT JOIN feeds USING (config_id)
LEFT JOIN moved ON moved.folder = archive_folder AND name = source_file
    AND epoch_us(moved_at) - epoch_us(end_timestamp) BETWEEN -60e6 AND 600e6
WHERE status = 'SUCCESS' AND is_file
QUALIFY row_number() OVER (PARTITION BY audit_id ORDER BY moved_at) = 1
