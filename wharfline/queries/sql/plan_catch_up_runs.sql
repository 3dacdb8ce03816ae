WITH RECURSIVE queue AS MATERIALIZED (
    SELECT file_path, config_id, size_bytes, row_number() OVER (PARTITION BY config_id ORDER BY modified_at, file_path) AS n
    FROM claimed WHERE pending
), planned AS (
    SELECT file_path, config_id, n, 1::bigint AS run_no, size_bytes AS bytes_so_far FROM queue WHERE n = 1
    UNION ALL
    SELECT queue.file_path, queue.config_id, queue.n,
        run_no + if(bytes_so_far + size_bytes > 16384, 1, 0),
        size_bytes + if(bytes_so_far + size_bytes > 16384, 0, bytes_so_far)
    FROM planned JOIN queue ON queue.config_id = planned.config_id AND queue.n = planned.n + 1
)
SELECT * EXCLUDE (n) FROM planned
