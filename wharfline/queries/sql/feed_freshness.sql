WITH runs AS (
    SELECT run_id, min(start_timestamp) AS started_at FROM load_audit GROUP BY run_id
), last_loads AS (
    SELECT config_id, end_timestamp AS last_success_at, source_file AS last_file FROM load_audit WHERE status = 'SUCCESS'
    QUALIFY row_number() OVER (PARTITION BY config_id ORDER BY end_timestamp DESC, source_file DESC) = 1
)
SELECT config_id, last_success_at, last_file, if(last_file IS NULL, NULL, count(run_id)) AS runs_since,
    CASE WHEN runs_since IS NULL THEN 'NEVER_LOADED' WHEN runs_since >= 3 THEN 'STALE' ELSE 'FRESH' END AS state
FROM feed_config LEFT JOIN last_loads USING (config_id) LEFT JOIN runs ON started_at > last_success_at
WHERE active_flag
GROUP BY config_id, last_success_at, last_file
