SELECT texts[1] AS _c0, texts[2] AS _c1, texts[3] AS _c2, texts[4] AS _c3, texts[5] AS _c4, lineage.*
FROM deliveries JOIN csv_records USING (body)
WHERE status = 'SUCCESS' AND target = 'lake.telemetry.meter_readings' AND mode = 'APPEND'
    AND NOT header_flag AND NOT infer_schema_flag
