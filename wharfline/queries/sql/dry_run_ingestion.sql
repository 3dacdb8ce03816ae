WITH pending_files AS (
    SELECT *, count(*) FILTER (loadable AND mode = 'OVERWRITE') OVER (
        PARTITION BY target ORDER BY config_id, name ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_overwrites
    FROM deliveries WHERE pending
)
SELECT config_id, file_path AS source_path, target AS target_table, if(readable, records, 0) AS records,
    CASE WHEN NOT loadable THEN 'REJECT' WHEN later_overwrites > 0 THEN 'SUPERSEDE' ELSE 'LOAD' END AS action
FROM pending_files
