WITH RECURSIVE nodes AS (
    SELECT file_path, '' AS path, record AS node FROM deliveries JOIN json_records USING (body) WHERE record IS NOT NULL
    UNION ALL
    SELECT file_path, nodes.path || if(json_type(node) = 'ARRAY', '[]', '.' || member.key), member.value
    FROM nodes, json_each(node) member
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT file_path, path[2:] AS field_path,
    CASE WHEN bool_and(json_type(node) LIKE '%BIGINT' AND try_cast(node AS bigint) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
         WHEN bool_and(json_type(node) = 'BOOLEAN') THEN 'boolean'
         ELSE 'string' END AS field_type,
    count(*) AS value_count
FROM nodes WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY', 'NULL')
GROUP BY file_path, path
