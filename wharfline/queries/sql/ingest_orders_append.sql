SELECT try_cast(cell['order_id'] AS bigint) AS order_id, try_cast(cell['customer_id'] AS bigint) AS customer_id,
    try_cast(cell['product_id'] AS bigint) AS product_id,
    try_cast(cell['order_ts'] AS timestamp) AT TIME ZONE 'UTC' AS order_ts,
    try_cast(cell['quantity'] AS int) AS quantity, try_cast(cell['amount'] AS double) AS amount,
    cell['currency'] AS currency, cell['order_status'] AS order_status, cell['note'] AS note,
    cell['coupon_code'] AS coupon_code, lineage.*
FROM deliveries JOIN csv_rows USING (body)
WHERE status = 'SUCCESS' AND target = 'lake.retail.bronze_orders' AND mode = 'APPEND'
UNION ALL BY NAME
SELECT * EXCLUDE (_run_id) FROM bronze_orders
