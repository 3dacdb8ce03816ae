SELECT
    if(json_type(record, '$.product_id') IN ('BIGINT', 'UBIGINT'), try_cast(record ->> '$.product_id' AS bigint), NULL) AS product_id,
    if(json_type(record, '$.title') = 'VARCHAR', record ->> '$.title', NULL) AS title,
    if(json_type(record, '$.category') = 'VARCHAR', record ->> '$.category', NULL) AS category,
    if(json_type(record, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(record ->> '$.price' AS double), NULL) AS price,
    if(json_type(record, '$.in_stock') = 'BOOLEAN', try_cast(record ->> '$.in_stock' AS boolean), NULL) AS in_stock,
    if(json_type(record, '$.shelf_code') = 'VARCHAR', record ->> '$.shelf_code', NULL) AS shelf_code,
    if(json_type(record, '$.box.height_mm') IN ('BIGINT', 'UBIGINT'), try_cast(record ->> '$.box.height_mm' AS bigint), NULL) AS height_mm,
    if(json_type(record, '$.box.width_mm') IN ('BIGINT', 'UBIGINT'), try_cast(record ->> '$.box.width_mm' AS bigint), NULL) AS width_mm,
    if(json_type(record, '$.tags') = 'ARRAY',
       list_transform(json_extract(record, '$.tags[*]'), lambda tag: if(json_type(tag, '$') = 'VARCHAR', tag ->> '$', NULL)), NULL) AS tags,
    lineage.*
FROM product_lists JOIN json_records USING (body) WHERE is_last
UNION ALL BY NAME
SELECT * EXCLUDE (_run_id) FROM bronze_products WHERE NOT EXISTS (FROM product_lists)
