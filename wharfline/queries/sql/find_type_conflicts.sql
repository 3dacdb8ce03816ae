SELECT file_path, column_name, config_id, column_type, count(*) AS misfits, min(text) AS example
FROM deliveries JOIN misfits USING (body)
WHERE pending AND format = 'CSV'
GROUP BY ALL
