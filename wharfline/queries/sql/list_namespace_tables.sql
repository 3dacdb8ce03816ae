WITH targets (table_catalog, table_schema, table_name) AS (
    SELECT target_catalog, target_schema, target_table FROM feed_config WHERE active_flag
)
SELECT table_catalog, table_schema, table_name, bool_or(listed) AS table_exists, count(*) FILTER (NOT listed) AS active_feeds
FROM (
    SELECT *, false AS listed FROM targets
    UNION ALL BY NAME
    SELECT *, true AS listed FROM catalog_tables SEMI JOIN targets USING (table_catalog, table_schema)
)
GROUP BY ALL
