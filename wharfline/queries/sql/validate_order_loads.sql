SELECT _run_id, _config_id, _source_file_path, count(*) AS row_count, count(*) FILTER (missing) AS missing_required,
    count(*) FILTER (unknown) AS bad_status, count(*) FILTER (missing OR unknown) AS bad_rows, bad_rows = 0 AS accepted
FROM (
    SELECT *, order_id IS NULL OR product_id IS NULL OR order_ts IS NULL OR order_status IS NULL AS missing,
        upper(trim(order_status, ' ')) NOT IN ('NEW', 'PAID', 'SHIPPED', 'CANCELLED') AS unknown
    FROM bronze_orders
)
GROUP BY _run_id, _config_id, _source_file_path
