-- The number of stored files is not stated here.
SELECT load_day, count(*) AS row_count, count(DISTINCT _source_file_path) AS source_files,
    count(DISTINCT order_id) AS orders, coalesce(sum(quantity), 0)::bigint AS quantity
FROM order_rows GROUP BY load_day
