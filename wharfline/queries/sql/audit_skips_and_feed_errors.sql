SELECT config_id, file_name_pattern AS source_file, source_path, status, message AS error_message FROM idle_feeds
UNION ALL
SELECT config_id, name, file_path, 'SKIPPED', 'File was already processed successfully.' FROM claimed WHERE NOT pending
