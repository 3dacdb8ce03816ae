SELECT config_id, file_path AS source_path, earlier_loads,
    if(loadable, 'SUCCESS', 'FAILED') AS status, if(loadable, records, 0) AS records_written
FROM deliveries WHERE modified_at > loaded_at
