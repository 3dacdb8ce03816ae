SELECT *, median(records) OVER earlier AS baseline,
    CASE WHEN records > 4 * baseline THEN 'HIGH' WHEN records < baseline / 4 THEN 'LOW' END AS direction
FROM (
    SELECT config_id, start_day AS load_day, sum(records_written)::bigint AS records
    FROM audit WHERE status = 'SUCCESS' GROUP BY ALL
)
WINDOW earlier AS (PARTITION BY config_id ORDER BY load_day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier >= 7 AND direction IS NOT NULL
