WITH origins AS (
    SELECT customer_id, _config_id, _source_file_path, count(*) AS row_count, max(_ingestion_timestamp) AS last_loaded_at
    FROM (FROM bronze_orders UNION ALL BY NAME FROM bronze_customers)
    WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT origins.*, max(file_path) AS archive_file
FROM origins
LEFT JOIN feeds ON config_id = _config_id
LEFT JOIN moved ON moved.folder = archive_folder AND name = split_part(_source_file_path, '/', -1)
GROUP BY ALL
