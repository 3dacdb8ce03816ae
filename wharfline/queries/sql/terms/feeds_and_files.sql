-- Each feed with its settings normalised. A blank folder or pattern is null.
feeds AS (
    SELECT config_id, source_name, file_name_pattern, source_path, header_flag, infer_schema_flag,
        active_flag IS TRUE AS is_active,
        concat_ws('.', target_catalog, target_schema, target_table) AS target,
        lower(nullif(trim(file_name_pattern, padding), '')) AS pattern,
        rtrim(nullif(trim(source_path, padding), ''), '/') AS folder,
        rtrim(nullif(trim(archive_path, padding), ''), '/') AS archive_folder,
        rtrim(nullif(trim(error_path, padding), ''), '/') AS error_folder,
        upper(trim(file_format, padding)) AS format,
        upper(trim(load_type, padding)) AS mode,
        CASE upper(trim(delimiter_name, padding))
            WHEN 'COMMA' THEN ',' WHEN 'PIPE' THEN '|' WHEN 'TAB' THEN chr(9) WHEN 'SEMICOLON' THEN ';'
            ELSE if(delimiter_name IN (',', '|', chr(9), ';'), delimiter_name, NULL) END AS delimiter,
        (format IN ('JSON', 'PARQUET') OR format = 'CSV' AND delimiter IS NOT NULL
            AND header_flag IS NOT NULL AND infer_schema_flag IS NOT NULL) AS has_reader,
        has_reader AND mode IN ('APPEND', 'OVERWRITE') AS usable,
        (folder IN (SELECT folder_path FROM landing_folders WHERE listable)) IS TRUE AS can_list
    FROM (SELECT *, e' \t\n\r\f' AS padding FROM feed_config)
),
audit AS (
    SELECT DISTINCT *,
        ends_with(source_path, '/' || source_file) AS is_file,
        epoch_us(end_timestamp) - epoch_us(start_timestamp) AS micros,
        CAST(make_timestamp(epoch_us(start_timestamp)) AS date) AS start_day
    FROM load_audit
),
order_rows AS (
    SELECT *, CAST(make_timestamp(epoch_us(_ingestion_timestamp)) AS date) AS load_day FROM bronze_orders
),
waiting AS (
    SELECT *, regexp_replace(file_path, '/[^/]*$', '') AS folder, split_part(file_path, '/', -1) AS name
    FROM landing_files
),
moved AS (
    SELECT *,
        regexp_replace(file_path, '/[^/]*$', '') AS folder,
        try_strptime(regexp_extract(file_path, '/(\d{8}_\d{6})_[^/]*$', 1), '%Y%m%d_%H%M%S') AS moved_at,
        if(moved_at IS NULL, NULL, split_part(file_path, '/', -1)[17:]) AS name
    FROM moved_files
),
-- Every feed and waiting file that it matches, with the feed's earlier loads of that path.
matches AS (
    SELECT feeds.*, waiting.* EXCLUDE (folder), loads.loaded_at, loads.earlier_loads, loads.loaded_at IS NULL AS pending
    FROM feeds
    JOIN waiting ON can_list AND waiting.folder = feeds.folder AND lower(name) GLOB pattern
    LEFT JOIN (
        SELECT config_id, source_path, max(end_timestamp) AS loaded_at, count(DISTINCT run_id) AS earlier_loads
        FROM load_audit WHERE status = 'SUCCESS' GROUP BY ALL
    ) loads ON loads.config_id = feeds.config_id AND loads.source_path = file_path
),
claimed AS (
    SELECT * FROM matches WHERE is_active QUALIFY config_id = min(config_id) OVER (PARTITION BY file_path)
),
-- The active feeds that claim no file, with their audit status and message.
idle_feeds AS (
    SELECT *,
        if(folder IS NULL OR can_list AND pattern IS NULL, 'FAILED', 'SKIPPED') AS status,
        CASE WHEN folder IS NULL THEN 'Source path is missing in configuration.'
             WHEN NOT can_list THEN printf('Source path does not exist or cannot be accessed: %s.', folder)
             WHEN pattern IS NULL THEN 'file_name_pattern is missing in configuration.'
             ELSE printf('No files matched pattern ''%s'' inside ''%s''.', file_name_pattern, source_path) END AS message
    FROM feeds WHERE is_active AND config_id NOT IN (SELECT config_id FROM claimed)
)
