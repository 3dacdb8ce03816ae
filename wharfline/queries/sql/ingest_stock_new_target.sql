SELECT try_cast(regexp_extract(cell['sku'], '^[+-]?\d+$') AS int) AS sku,
    try_cast(regexp_extract(cell['pallet_code'], '^[+-]?\d+$') AS decimal(21, 0)) AS pallet_code,
    try_cast(regexp_extract(cell['on_hand'], '^[+-]?\d+$') AS int) AS on_hand,
    try_cast(cell['unit_cost'] AS double) AS unit_cost,
    CASE lower(cell['damaged']) WHEN 'true' THEN true WHEN 'false' THEN false END AS damaged,
    try_strptime(cell['counted_on'], '%Y-%m-%d')::date AS counted_on, cell['remark'] AS remark, lineage.*
FROM deliveries JOIN csv_rows USING (body)
WHERE status = 'SUCCESS' AND target = 'lake.inventory.stock_counts' AND mode = 'APPEND'
    AND header_flag AND infer_schema_flag
