WITH lost AS (
    SELECT run_id, config_id, source_path FROM load_audit WHERE status = 'SUCCESS' AND target_table = 'lake.retail.bronze_orders'
    EXCEPT SELECT _run_id, _config_id, _source_file_path FROM bronze_orders
), copies AS (
    SELECT * FROM judged WHERE place = 'archive' QUALIFY file_path = max(file_path) OVER (PARTITION BY config_id, name)
), quantities AS (
    SELECT body, sum(try_cast(cell['quantity'] AS int)) AS quantity FROM csv_rows GROUP BY body
)
SELECT lost.*, file_path AS archive_file,
    CASE WHEN file_path IS NULL THEN 'NO_COPY' WHEN content IS NULL AND parquet_rows IS NULL THEN 'COLD'
         WHEN loadable THEN 'RESTORED' ELSE 'FAILED' END AS outcome,
    if(outcome = 'RESTORED', records, 0) AS rows_restored,
    if(outcome = 'RESTORED', coalesce(quantity, 0), 0)::bigint AS quantity_restored
FROM lost
LEFT JOIN copies ON copies.config_id = lost.config_id AND name = split_part(lost.source_path, '/', -1)
LEFT JOIN quantities USING (body)
