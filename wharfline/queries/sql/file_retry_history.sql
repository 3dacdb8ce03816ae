WITH failed AS (
    SELECT config_id, source_path, count(*) AS failures, min(start_timestamp) AS first_failed_at
    FROM audit
    WHERE is_file AND status = 'FAILED' AND audit_id NOT IN (SELECT audit_id FROM audit WHERE is_file AND status = 'SUCCESS')
    GROUP BY ALL
)
SELECT *, (epoch_us(recovered_at) - epoch_us(first_failed_at)) // 1000000 AS seconds_to_recover
FROM (
    SELECT *, (
        SELECT min(start_timestamp) FROM audit
        WHERE is_file AND status = 'SUCCESS' AND start_timestamp > first_failed_at
            AND audit.config_id = failed.config_id AND audit.source_path = failed.source_path
    ) AS recovered_at
    FROM failed
)
