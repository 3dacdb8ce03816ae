WITH versions AS (
    SELECT * REPLACE (upper(trim(country, ' ')) AS country, upper(trim(segment, ' ')) AS segment)
    FROM (SELECT *, true AS is_new FROM new_customers UNION ALL BY NAME SELECT *, false AS is_new FROM bronze_customers)
    WHERE customer_id IS NOT NULL
)
SELECT customer_id, full_name, email, city, country, segment, credit_limit, signup_date, opted_in, changed_at,
    first(_ingestion_timestamp) OVER (PARTITION BY customer_id ORDER BY is_new, _ingestion_timestamp) AS created_timestamp,
    _ingestion_timestamp AS updated_timestamp
FROM versions
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY is_new DESC, _ingestion_timestamp DESC, changed_at DESC,
    full_name, email, city, country, segment, credit_limit, signup_date, opted_in) = 1
