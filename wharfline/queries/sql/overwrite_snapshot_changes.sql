WITH listed AS (
    SELECT 0 AS list_no, product_id, title, category, price, in_stock FROM bronze_products
    UNION ALL
    SELECT list_no,
        if(json_type(record, 'product_id') LIKE '%BIGINT', try_cast(record ->> 'product_id' AS bigint), NULL),
        if(json_type(record, 'title') = 'VARCHAR', record ->> 'title', NULL),
        if(json_type(record, 'category') = 'VARCHAR', record ->> 'category', NULL),
        if(json_type(record, 'price') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(record ->> 'price' AS double), NULL),
        if(json_type(record, 'in_stock') = 'BOOLEAN', try_cast(record ->> 'in_stock' AS boolean), NULL)
    FROM product_lists JOIN json_records USING (body)
), products AS (
    SELECT list_no, product_id, min({title: title, category: category, price: price, in_stock: in_stock}) AS state
    FROM listed WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT file_path, product_id,
    CASE WHEN older.state IS NULL THEN 'INSERT' WHEN newer.state IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS change_type,
    older.state.price AS old_price, newer.state.price AS new_price
FROM products newer
FULL JOIN (SELECT * REPLACE (list_no + 1 AS list_no) FROM products) older USING (list_no, product_id)
JOIN product_lists USING (list_no)
WHERE newer.state IS DISTINCT FROM older.state
