SELECT file_path, config_id, format AS file_format, if(readable, records, NULL) AS records,
    CASE WHEN NOT readable THEN 'UNREADABLE' WHEN records = 0 THEN 'EMPTY' ELSE 'OK' END AS state
FROM deliveries WHERE usable
