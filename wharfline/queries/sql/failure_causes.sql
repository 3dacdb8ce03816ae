SELECT target_table, trim(regexp_replace(regexp_replace(headline, '''[^'']*''', '?', 'g'), '[0-9]+', '#', 'g'), ' ') AS cause,
    count(*) AS failures, count(DISTINCT config_id) AS feeds,
    min(start_timestamp) AS first_seen, max(start_timestamp) AS last_seen
FROM (SELECT *, regexp_split_to_array(error_message, '[\r\n]')[1] AS headline FROM audit WHERE status = 'FAILED')
GROUP BY ALL
