WITH owned AS (
    SELECT * FROM judged WHERE place = 'error' AND is_active AND mode = 'APPEND' AND lower(name) GLOB pattern
    QUALIFY config_id = min(config_id) OVER (PARTITION BY file_path)
), loaded AS (
    SELECT DISTINCT config_id, source_file AS name, true AS is_loaded FROM load_audit WHERE status = 'SUCCESS'
)
SELECT config_id, name AS source_file, file_path,
    CASE WHEN is_loaded THEN 'ALREADY_LOADED' WHEN content IS NULL AND parquet_rows IS NULL THEN 'COLD'
         WHEN loadable THEN 'LOADED' ELSE 'FAILED' END AS outcome,
    if(outcome = 'LOADED', records, 0) AS records_written
FROM owned LEFT JOIN loaded USING (config_id, name)
QUALIFY file_path = max(file_path) OVER (PARTITION BY config_id, name)
