SELECT _config_id, count(*) AS row_count,
    count(*) FILTER (customer_id IS NULL) AS no_customer,
    count(customer_id) FILTER (known_since IS NULL) AS customer_unknown,
    count(*) FILTER (known_since > _ingestion_timestamp) AS customer_later,
    count(*) FILTER (known_since <= _ingestion_timestamp) AS customer_present,
    count(product_id) FILTER (is_listed IS NULL) AS product_unknown
FROM bronze_orders
LEFT JOIN (SELECT customer_id, min(_ingestion_timestamp) AS known_since FROM bronze_customers GROUP BY ALL) USING (customer_id)
LEFT JOIN (SELECT DISTINCT product_id, true AS is_listed FROM bronze_products) USING (product_id)
GROUP BY _config_id
