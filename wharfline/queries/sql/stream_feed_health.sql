SELECT config_id, first(status ORDER BY end_timestamp DESC, status) AS last_status, last_success_at,
    count(*) FILTER (status = 'FAILED' AND (last_success_at IS NULL OR end_timestamp > last_success_at)) AS open_failures,
    open_failures >= 3 AS alert
FROM (SELECT *, max(end_timestamp) FILTER (status = 'SUCCESS') OVER (PARTITION BY config_id) AS last_success_at FROM audit)
GROUP BY config_id, last_success_at
