SELECT * FROM feed_config WHERE active_flag ORDER BY config_id
