SELECT file_path,
    first(file_path) OVER in_order AS original_path,
    first(is_moved) OVER in_order AS original_moved,
    count(*) OVER (PARTITION BY content) AS copies
FROM (SELECT *, false AS is_moved FROM landing_files UNION ALL SELECT *, true FROM moved_files)
WHERE parquet_rows IS NULL AND regexp_matches(content, '\S')
WINDOW in_order AS (PARTITION BY content ORDER BY modified_at, is_moved DESC, file_path)
QUALIFY NOT is_moved AND row_number() OVER in_order > 1
