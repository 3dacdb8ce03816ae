SELECT config_id, source_name, name AS source_file, file_path AS source_path, target AS target_table, mode AS load_type,
    if(pending AND readable, records, 0) AS records_read, if(status = 'SUCCESS', records, 0) AS records_written, status
FROM deliveries
UNION ALL
SELECT config_id, source_name, file_name_pattern, source_path, target, mode, 0, 0, status FROM idle_feeds
