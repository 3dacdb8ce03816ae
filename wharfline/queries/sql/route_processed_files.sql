WITH destinations AS (
    SELECT file_path, config_id, status,
        CASE status WHEN 'SUCCESS' THEN archive_folder WHEN 'FAILED' THEN error_folder END AS destination
    FROM deliveries
)
SELECT file_path, config_id,
    CASE WHEN destination IS NULL THEN 'STAYED' WHEN status = 'SUCCESS' THEN 'ARCHIVED' ELSE 'QUARANTINED' END AS outcome,
    coalesce(destination || '/20250306_000000_' || name, file_path) AS final_path
FROM waiting LEFT JOIN destinations USING (file_path)
