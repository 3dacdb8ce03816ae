WITH feed_runs AS (
    SELECT config_id, run_id, min(start_timestamp) AS began, max(end_timestamp) AS ended,
        bool_or(status = 'FAILED') AND NOT bool_or(status = 'SUCCESS') AS is_bad,
        row_number() OVER (PARTITION BY config_id ORDER BY min(start_timestamp) DESC, run_id DESC) AS age
    FROM load_audit GROUP BY config_id, run_id
)
SELECT config_id, arg_max(run_id, age) AS first_run_id, count(*) AS runs,
    min(began) AS started_at, max(ended) AS ended_at, min(age) = 1 AS ongoing
FROM (SELECT *, age - row_number() OVER (PARTITION BY config_id ORDER BY age) AS streak FROM feed_runs WHERE is_bad)
GROUP BY config_id, streak HAVING count(*) >= 2
