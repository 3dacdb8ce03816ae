SELECT
    if(json_type(record, '$.event_id') IN ('BIGINT', 'UBIGINT'), try_cast(record ->> '$.event_id' AS bigint), NULL) AS event_id,
    if(json_type(record, '$.event_time') = 'VARCHAR', record ->> '$.event_time', NULL) AS event_time,
    if(json_type(record, '$.kind') = 'VARCHAR', record ->> '$.kind', NULL) AS kind,
    if(json_type(record, '$.device.serial') = 'VARCHAR', record ->> '$.device.serial', NULL) AS serial,
    if(json_type(record, '$.device.firmware') = 'VARCHAR', record ->> '$.device.firmware', NULL) AS firmware,
    if(json_type(record, '$.device.battery') IN ('BIGINT', 'UBIGINT'), try_cast(record ->> '$.device.battery' AS bigint), NULL) AS battery,
    if(json_type(record, '$.samples') = 'ARRAY', list_transform(json_extract(record, '$.samples[*]'), lambda item: if(
        json_type(item) = 'OBJECT', {
            name: if(json_type(item, '$.name') = 'VARCHAR', item ->> '$.name', NULL),
            unit: if(json_type(item, '$.unit') = 'VARCHAR', item ->> '$.unit', NULL),
            value: if(json_type(item, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(item ->> '$.value' AS double), NULL)
        }, NULL)), NULL) AS samples,
    if(record IS NULL, line, NULL) AS _corrupt_record, lineage.*
FROM deliveries JOIN json_records USING (body)
WHERE status = 'SUCCESS' AND target = 'lake.telemetry.device_events' AND mode = 'APPEND'
