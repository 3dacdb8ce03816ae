SELECT _config_id, _source_file_path, count(DISTINCT _run_id) AS loads, kept_run_id,
    count(*) FILTER (_run_id = kept_run_id) AS rows_kept, count(*) FILTER (_run_id != kept_run_id) AS rows_removed
FROM (
    SELECT *, first(_run_id) OVER (
        PARTITION BY _config_id, _source_file_path ORDER BY _ingestion_timestamp DESC, _run_id DESC) AS kept_run_id
    FROM bronze_orders
)
GROUP BY ALL
