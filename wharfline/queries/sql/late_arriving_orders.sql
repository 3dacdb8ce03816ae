SELECT order_day, load_day, (load_day - order_day)::int AS days_late, count(*) AS row_count,
    (sum(count(*)) OVER (PARTITION BY order_day ORDER BY load_day))::bigint AS rows_so_far,
    rows_so_far / sum(count(*)) OVER (PARTITION BY order_day) AS completeness
FROM (SELECT (order_ts AT TIME ZONE 'UTC')::date AS order_day, load_day FROM order_rows WHERE order_ts IS NOT NULL)
GROUP BY order_day, load_day
