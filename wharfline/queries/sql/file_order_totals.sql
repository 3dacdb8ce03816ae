SELECT run_id, config_id, source_path, upper(trim(currency, ' ')) AS currency, loaded_at,
    count(_run_id) AS row_count, count(DISTINCT order_id) AS orders, round(sum(amount), 2) AS amount
FROM (
    SELECT run_id, config_id, source_path, max(end_timestamp) AS loaded_at
    FROM load_audit WHERE status = 'SUCCESS' AND target_table = 'lake.retail.bronze_orders' GROUP BY ALL
)
LEFT JOIN bronze_orders ON _run_id = run_id AND _config_id = config_id AND _source_file_path = source_path
GROUP BY ALL
