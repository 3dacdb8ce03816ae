WITH found (target_table, run_id, config_id, source_path, n) AS (
    SELECT 'lake.retail.bronze_orders', _run_id, _config_id, _source_file_path, count(*) FROM bronze_orders GROUP BY ALL
    UNION ALL
    SELECT 'lake.retail.bronze_customers', _run_id, _config_id, _source_file_path, count(*) FROM bronze_customers GROUP BY ALL
), audited AS (
    SELECT target_table, run_id, config_id, source_path,
        sum(records_read)::bigint AS records_read, sum(records_written)::bigint AS records_written
    FROM audit WHERE status = 'SUCCESS' AND target_table IN ('lake.retail.bronze_orders', 'lake.retail.bronze_customers')
    GROUP BY ALL
)
SELECT * EXCLUDE (n), coalesce(n, 0) AS rows_found,
    CASE WHEN records_read IS NULL THEN 'UNAUDITED' WHEN records_read = rows_found AND records_written = rows_found THEN 'OK'
         WHEN rows_found = 0 THEN 'MISSING' ELSE 'MISMATCH' END AS verdict
FROM audited FULL JOIN found USING (target_table, run_id, config_id, source_path)
