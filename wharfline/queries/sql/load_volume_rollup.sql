SELECT (3 - bit_count(grouping(week_start, target_table, config_id)))::int AS level, week_start, target_table, config_id,
    count(*) AS attempts, avg(1 - loaded) AS failure_rate, sum(loaded * written)::bigint AS records_written,
    if(sum(loaded * micros) > 0, records_written / (sum(loaded * micros) / 1e6), NULL) AS records_per_second
FROM (
    SELECT date_trunc('week', start_day)::date AS week_start, target_table, config_id, micros,
        records_written AS written, (status = 'SUCCESS')::int AS loaded
    FROM audit WHERE is_file AND status IN ('SUCCESS', 'FAILED')
)
GROUP BY ROLLUP (week_start, target_table, config_id) HAVING count(*) > 0
