SELECT * EXCLUDE (_source_file_name, _config_id, _run_id), count(*) OVER (PARTITION BY order_id) AS versions
FROM bronze_orders WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingestion_timestamp DESC, order_ts DESC,
    customer_id, product_id, quantity, amount, currency, order_status, note, _source_file_path) = 1
