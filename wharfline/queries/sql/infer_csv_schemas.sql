SELECT file_path, column_no::int AS column_no, header AS column_name,
    CASE WHEN NOT infer_schema_flag OR count(text) = 0 THEN 'string'
         WHEN bool_and(text SIMILAR TO '[+-]?0*\d{1,38}') THEN CASE count(text)
             WHEN count(try_cast(text AS int)) THEN 'int'
             WHEN count(try_cast(text AS bigint)) THEN 'bigint'
             ELSE 'decimal' END
         WHEN bool_and(text SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)') THEN 'double'
         WHEN bool_and(lower(text) IN ('true', 'false')) THEN 'boolean'
         WHEN count(text) > count(try_strptime(text, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])) THEN 'string'
         WHEN bool_and(length(text) = 10) THEN 'date'
         WHEN bool_and(length(text) IN (10, 19)) THEN 'timestamp'
         ELSE 'string' END AS column_type,
    count(*) - count(text) AS null_count
FROM deliveries JOIN csv_cells USING (body)
GROUP BY file_path, column_no, header, infer_schema_flag
