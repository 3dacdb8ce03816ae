SELECT file_path AS source_path, config_id, target AS target_table, status,
    if(status = 'SUCCESS', records, 0) AS records_written, records_written AS rows_in_target
FROM deliveries WHERE mode = 'APPEND'
