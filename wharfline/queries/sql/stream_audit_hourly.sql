SELECT date_trunc('hour', start_timestamp) AS window_start, target_table, status, count(*) AS attempts,
    sum(records_read)::bigint AS records_read, sum(records_written)::bigint AS records_written
FROM audit GROUP BY ALL
