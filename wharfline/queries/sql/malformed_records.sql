SELECT file_path, line_no, config_id, if(surplus < 0, 'TOO_FEW_FIELDS', 'TOO_MANY_FIELDS') AS problem, line
FROM deliveries JOIN csv_records USING (body) WHERE surplus != 0
UNION ALL
SELECT file_path, line_no, config_id, 'CORRUPT_JSON', line
FROM deliveries JOIN json_records USING (body) WHERE record IS NULL
