SELECT shipment.*, lineage.*
FROM (
    SELECT unnest(parquet_rows) AS shipment, lineage FROM deliveries
    WHERE status = 'SUCCESS' AND target = 'lake.logistics.shipments' AND mode = 'APPEND'
)
