SELECT config_id, file_path AS source_path, name AS source_file, size_bytes,
    config_id = min(config_id) OVER (PARTITION BY file_path) AS claimed, NOT pending AS already_loaded
FROM matches WHERE is_active
