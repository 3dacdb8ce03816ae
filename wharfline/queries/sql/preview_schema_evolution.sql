WITH appends AS (
    SELECT * FROM deliveries WHERE pending AND readable AND records > 0 AND mode = 'APPEND' AND format != 'PARQUET'
), named AS (
    SELECT body, unnest(names) AS header FROM csv_headers
    UNION SELECT body, unnest(coalesce(json_keys(record), ['_corrupt_record'])) FROM json_records
), mentions AS (
    SELECT target, lower(header) AS column_name, file_path FROM appends JOIN named USING (body)
    UNION SELECT target, column_name, NULL FROM bronze_columns
)
SELECT target AS target_table, column_name, bool_and(file_path IS NOT NULL) AS is_new,
    count(file_path) AS files_with, files - count(file_path) AS files_without, min(file_path) AS first_file
FROM mentions JOIN (SELECT target, count(*) AS files FROM appends GROUP BY target) USING (target)
WHERE column_name NOT IN ('_source_file_name', '_source_file_path', '_config_id', '_run_id', '_ingestion_timestamp')
GROUP BY target, column_name, files
