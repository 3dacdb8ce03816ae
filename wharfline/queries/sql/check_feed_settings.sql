SELECT config_id, is_active, target AS target_table, delimiter,
    CASE WHEN folder IS NULL THEN 'BLANK_PATH'
         WHEN NOT can_list THEN 'FOLDER_NOT_LISTABLE'
         WHEN pattern IS NULL THEN 'BLANK_PATTERN'
         WHEN format NOT IN ('CSV', 'JSON', 'PARQUET') THEN 'BAD_FORMAT'
         WHEN format = 'CSV' AND delimiter IS NULL THEN 'BAD_DELIMITER'
         WHEN NOT has_reader THEN 'NULL_OPTION'
         WHEN NOT usable THEN 'BAD_LOAD_TYPE'
         WHEN archive_folder IS NULL OR error_folder IS NULL THEN 'NO_DESTINATION' END AS problem
FROM feeds
