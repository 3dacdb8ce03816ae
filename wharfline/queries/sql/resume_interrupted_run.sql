SELECT config_id, file_path AS source_path, records, count(_run_id) AS rows_before,
    CASE rows_before WHEN 0 THEN 'LOADED' WHEN records THEN 'RECOVERED' ELSE 'FAILED' END AS action,
    if(rows_before = 0, records, rows_before) AS rows_after
FROM deliveries LEFT JOIN bronze_orders ON _config_id = config_id AND _source_file_path = file_path
WHERE status = 'SUCCESS' AND target = 'lake.retail.bronze_orders' AND mode = 'APPEND'
GROUP BY config_id, file_path, records
