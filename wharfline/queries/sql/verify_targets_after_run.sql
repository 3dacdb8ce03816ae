WITH bronze (target, row_count) AS (
    SELECT 'lake.retail.bronze_orders', count(*) FROM bronze_orders
    UNION ALL SELECT 'lake.retail.bronze_customers', count(*) FROM bronze_customers
    UNION ALL SELECT 'lake.retail.bronze_products', count(*) FROM bronze_products
), applied AS (
    SELECT target, mode, records, count(*) FILTER (mode = 'OVERWRITE') OVER later = 0 AS lasts
    FROM deliveries WHERE status = 'SUCCESS'
    WINDOW later AS (PARTITION BY target ORDER BY config_id, name ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
), loaded AS (
    SELECT target, count(*) AS files, sum(records) FILTER (lasts) AS added, bool_or(mode = 'OVERWRITE') AS replaced
    FROM applied GROUP BY target
), listed AS (
    SELECT concat_ws('.', table_catalog, table_schema, table_name) AS target, true AS is_listed FROM catalog_tables
)
SELECT target AS target_table,
    bronze.row_count IS NOT NULL OR is_listed IS TRUE AS existed_before,
    existed_before OR files IS NOT NULL AS exists_after,
    coalesce(files, 0) AS files_loaded,
    if(exists_after, if(replaced, 0, coalesce(bronze.row_count, 0)) + coalesce(added, 0), NULL)::bigint AS row_count
FROM (SELECT DISTINCT target FROM feeds WHERE is_active)
LEFT JOIN bronze USING (target) LEFT JOIN listed USING (target) LEFT JOIN loaded USING (target)
