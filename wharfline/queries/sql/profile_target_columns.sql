WITH records AS (
    SELECT 'bronze_orders' AS table_name, _run_id, to_json(bronze_orders) AS record FROM bronze_orders
    UNION ALL SELECT 'bronze_customers', _run_id, to_json(bronze_customers) FROM bronze_customers
), cells AS (
    SELECT table_name, _run_id, column_name, column_type, json_extract_string(record, column_name) AS text
    FROM records JOIN bronze_columns ON target = 'lake.retail.' || table_name
)
SELECT table_name, _run_id, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
    count(DISTINCT text) AS distinct_count,
    if(column_type = 'string', count(*) FILTER (text != trim(text, ' ')), NULL) AS padded_count,
    if(column_type = 'string', max(length(text)), NULL)::int AS max_length
FROM cells GROUP BY table_name, _run_id, column_name, column_type
