SELECT run_id, min(start_timestamp) AS started_at, max(end_timestamp) AS ended_at, count(DISTINCT config_id) AS feeds,
    count(*) FILTER (is_file AND status = 'SUCCESS') AS files_loaded,
    count(*) FILTER (is_file AND status = 'FAILED') AS files_failed,
    count(*) FILTER (is_file AND status = 'SKIPPED') AS files_skipped,
    count(*) FILTER (NOT is_file AND status = 'FAILED') AS feeds_failed,
    count(*) FILTER (NOT is_file AND status = 'SKIPPED') AS feeds_skipped,
    coalesce(sum(records_written) FILTER (status = 'SUCCESS'), 0)::bigint AS records_written
FROM audit GROUP BY run_id
