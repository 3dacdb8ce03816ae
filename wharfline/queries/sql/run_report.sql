SELECT row_number() OVER (ORDER BY start_timestamp, config_id, source_path, audit_id, status) AS row_no, *
FROM (SELECT DISTINCT * FROM load_audit)
WHERE run_id = (SELECT first(run_id ORDER BY start_timestamp DESC, run_id DESC) FROM load_audit)
