WITH stored AS (
    SELECT concat_ws('.', table_catalog, table_schema, table_name) AS target, 0 AS row_count FROM catalog_tables
    UNION ALL SELECT 'lake.retail.bronze_orders', count(*) FROM bronze_orders
    UNION ALL SELECT 'lake.retail.bronze_customers', count(*) FROM bronze_customers
    UNION ALL SELECT 'lake.retail.bronze_products', count(*) FROM bronze_products
)
SELECT target AS target_table, count(row_count) > 0 AS table_exists, max(row_count) AS row_count
FROM feeds LEFT JOIN stored USING (target) WHERE is_active GROUP BY target
