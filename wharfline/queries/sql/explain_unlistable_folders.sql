SELECT config_id, source_name, folder,
    if(folder IN (SELECT folder_path FROM landing_folders), 'ACCESS_DENIED', 'NOT_FOUND') AS cause
FROM feeds WHERE is_active AND folder IS NOT NULL AND NOT can_list
