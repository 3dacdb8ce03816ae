SELECT file_path, config_id, loaded_at,
    CASE WHEN modified_at > loaded_at THEN 'REDELIVERED' WHEN archive_folder IS NULL THEN 'NO_DESTINATION'
         ELSE 'ARCHIVED' END AS action,
    if(action = 'ARCHIVED',
        archive_folder || strftime(loaded_at AT TIME ZONE 'UTC', '/%Y%m%d_%H%M%S_') || name, file_path) AS final_path
FROM claimed WHERE NOT pending
