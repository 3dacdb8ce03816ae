SELECT _config_id, run_id,
    count(DISTINCT _source_file_path) FILTER (_run_id = run_id) AS files_removed,
    count(*) FILTER (_run_id = run_id) AS rows_removed,
    count(*) FILTER (_run_id != run_id) AS rows_left
FROM (SELECT *, first(_run_id) OVER (ORDER BY _ingestion_timestamp DESC, _run_id DESC) AS run_id FROM bronze_orders)
GROUP BY ALL
