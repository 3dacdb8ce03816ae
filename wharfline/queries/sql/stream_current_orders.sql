SELECT order_id, order_ts, order_status, amount,
    min(_ingestion_timestamp) OVER (PARTITION BY order_id) AS first_loaded_at, _ingestion_timestamp AS last_loaded_at
FROM bronze_orders WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY _ingestion_timestamp DESC, order_ts DESC, order_status DESC, amount DESC) = 1
