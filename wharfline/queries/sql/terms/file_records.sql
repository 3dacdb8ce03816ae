-- The files that a job may read, with the settings that it reads them by.
bodies AS (
    SELECT *, concat_ws(' ', place, config_id, file_path) AS body FROM (
        SELECT 'landing' AS place, * FROM claimed
        UNION ALL BY NAME
        SELECT 'error' AS place, feeds.*, moved.* EXCLUDE (folder) FROM feeds JOIN moved ON moved.folder = error_folder
        UNION ALL BY NAME
        SELECT 'archive' AS place, moved.* EXCLUDE (folder),
            feeds.* REPLACE ('lake.retail.bronze_orders' AS target, 'APPEND' AS mode, has_reader AS usable)
        FROM feeds JOIN moved ON moved.folder = archive_folder
    )
),
lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY body) AS is_first FROM (
        SELECT * EXCLUDE (texts), unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no FROM (
            SELECT body, format, delimiter, header_flag,
                regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r\n|\r|\n') AS texts
            FROM bodies WHERE usable AND parquet_rows IS NULL
        )
    ) WHERE regexp_matches(line, '\S')
),
csv_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(delimiter || line, replace('[,]((?:"(?:[^"\\]|\\.?)*)?[^,]*)', ',', delimiter), 1),
        lambda field: nullif(if(regexp_full_match(field, '"([^"\\]|\\.?)*("\s*)?'),
            regexp_replace(regexp_extract(field, '"((?:[^"\\]|\\.?)*)', 1), '\\(["\\])', '\1', 'g'), field), '')
    ) AS fields
    FROM lines WHERE format = 'CSV'
),
csv_headers AS (
    SELECT body, list_transform(fields, lambda field, i: if(header_flag, coalesce(field, ''), '_c' || (i - 1))) AS names
    FROM csv_lines WHERE is_first
),
csv_records AS (
    SELECT body, line_no, line, names, len(fields) - len(names) AS surplus, list_resize(fields, len(names)) AS texts
    FROM csv_lines JOIN csv_headers USING (body) WHERE NOT (is_first AND header_flag)
),
csv_cells AS (
    SELECT body, line_no, generate_subscripts(names, 1) AS column_no, unnest(names) AS header, unnest(texts) AS text
    FROM csv_records
),
-- A corrupt record is null.
json_records AS (
    SELECT body, line_no, line, unnest(
        CASE WHEN json_type(parsed) = 'OBJECT' THEN [parsed]
             WHEN json_type(parsed) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(parsed, '$[*]'))
             THEN json_extract(parsed, '$[*]')
             ELSE [NULL] END) AS record
    FROM (SELECT *, try_cast(line AS json) AS parsed FROM lines WHERE format = 'JSON')
),
bronze_columns AS (
    SELECT 'lake.retail.' || name AS target, column_name,
        CASE WHEN column_type LIKE 'TIMESTAMP%' THEN 'timestamp' WHEN column_type = 'INTEGER' THEN 'int'
             WHEN column_type = 'VARCHAR' THEN 'string' ELSE lower(column_type) END AS column_type
    FROM (
        SELECT 'bronze_orders' AS name, * FROM (DESCRIBE bronze_orders)
        UNION ALL SELECT 'bronze_customers', * FROM (DESCRIBE bronze_customers)
        UNION ALL SELECT 'bronze_products', * FROM (DESCRIBE bronze_products)
    ) WHERE NOT starts_with(column_name, '_')
),
-- The values that the bronze column of their name cannot hold.
misfits AS (
    SELECT body, column_name, column_type, text
    FROM (
        SELECT body, header, text FROM csv_cells
        UNION ALL SELECT body, unnest(json_keys(record)), unnest(json_extract_string(record, '$.*')) FROM json_records
    )
    JOIN bodies USING (body)
    JOIN bronze_columns ON bronze_columns.target = bodies.target AND column_name = lower(header)
    WHERE mode = 'APPEND' AND text IS NOT NULL AND NOT CASE column_type
        WHEN 'int' THEN text SIMILAR TO '[+-]?\d+' AND try_cast(text AS int) IS NOT NULL
        WHEN 'bigint' THEN text SIMILAR TO '[+-]?\d+' AND try_cast(text AS bigint) IS NOT NULL
        WHEN 'double' THEN text SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)'
        WHEN 'boolean' THEN lower(text) IN ('true', 'false')
        WHEN 'date' THEN text SIMILAR TO '\d{4}-\d\d-\d\d' AND try_cast(text AS date) IS NOT NULL
        WHEN 'timestamp' THEN length(text) IN (10, 19) AND try_strptime(text, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) IS NOT NULL
        ELSE true END
),
-- Every body with its number of records, and whether it is readable and loadable.
judged AS (
    SELECT bodies.*,
        coalesce(len(parquet_rows), counts.n, 0) AS records,
        usable AND (format = 'PARQUET') = (parquet_rows IS NOT NULL) AND counts.sound IS DISTINCT FROM 0 AS readable,
        readable AND records > 0 AND has_misfit IS NULL AS loadable,
        CASE WHEN NOT pending THEN 'SKIPPED' WHEN loadable THEN 'SUCCESS' ELSE 'FAILED' END AS status
    FROM bodies
    LEFT JOIN (SELECT DISTINCT body, true AS has_misfit FROM misfits) USING (body)
    LEFT JOIN (
        SELECT body, count(*) AS n, count(*) AS sound FROM csv_records GROUP BY body
        UNION ALL SELECT body, count(*), count(record) FROM json_records GROUP BY body
    ) counts USING (body)
),
-- The claimed landing files, with the lineage that a run gives their rows.
deliveries AS (
    SELECT *, {
        _source_file_name: name, _source_file_path: file_path, _config_id: config_id,
        _ingestion_timestamp: TIMESTAMPTZ '2025-03-06 00:00:00+00'
    } AS lineage
    FROM judged WHERE place = 'landing'
),
-- Each CSV record as a map from lower-case column name to text.
csv_rows AS (
    SELECT body, map_from_entries(list((name, text))) AS cell
    FROM (SELECT body, line_no, lower(header) AS name, min(text) AS text FROM csv_cells GROUP BY ALL HAVING count(*) = 1)
    GROUP BY body, line_no
),
new_customers AS (
    SELECT try_cast(cell['customer_id'] AS bigint) AS customer_id, cell['full_name'] AS full_name,
        cell['email'] AS email, cell['city'] AS city, cell['country'] AS country, cell['segment'] AS segment,
        try_cast(cell['credit_limit'] AS double) AS credit_limit, try_cast(cell['signup_date'] AS date) AS signup_date,
        try_cast(cell['opted_in'] AS boolean) AS opted_in,
        try_cast(cell['changed_at'] AS timestamp) AT TIME ZONE 'UTC' AS changed_at, lineage.*
    FROM deliveries JOIN csv_rows USING (body)
    WHERE status = 'SUCCESS' AND target = 'lake.retail.bronze_customers' AND mode = 'APPEND'
),
-- The product lists that a run loads, numbered in their order.
product_lists AS (
    SELECT *, row_number() OVER (ORDER BY config_id, name) AS list_no, list_no = count(*) OVER () AS is_last
    FROM deliveries WHERE status = 'SUCCESS' AND target = 'lake.retail.bronze_products' AND mode = 'OVERWRITE'
)
