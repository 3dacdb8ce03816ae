WITH spans AS (
    SELECT config_id, unnest(generate_series(min(start_day), max(start_day), INTERVAL 1 DAY))::date AS start_day
    FROM audit GROUP BY config_id
), delivered AS (
    SELECT DISTINCT config_id, start_day, true AS came FROM audit WHERE is_file AND status IN ('SUCCESS', 'FAILED')
)
SELECT config_id, start_day AS missed_day,
    count(*) OVER same_weekday AS weekdays_in_span, count(came) OVER same_weekday AS weekdays_delivered
FROM spans LEFT JOIN delivered USING (config_id, start_day)
WINDOW same_weekday AS (PARTITION BY config_id, isodow(start_day))
QUALIFY came IS NULL AND weekdays_in_span >= 4 AND 4 * weekdays_delivered >= 3 * weekdays_in_span
