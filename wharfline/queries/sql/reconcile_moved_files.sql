WITH attempts AS (
    SELECT config_id, source_file, audit_id, bool_or(status = 'FAILED') AS failed
    FROM audit WHERE is_file AND status IN ('SUCCESS', 'FAILED') GROUP BY ALL
), compared AS (
    SELECT config_id, source_file,
        count(*) FILTER (NOT failed) AS expected_archived,
        (SELECT count(*) FROM moved WHERE moved.folder = archive_folder AND name = source_file) AS found_archived,
        count(*) FILTER (failed) AS expected_quarantined,
        (SELECT count(*) FROM moved WHERE moved.folder = error_folder AND name = source_file) AS found_quarantined
    FROM attempts LEFT JOIN feeds USING (config_id)
    GROUP BY config_id, source_file, archive_folder, error_folder
)
SELECT * FROM compared WHERE expected_archived != found_archived OR expected_quarantined != found_quarantined
