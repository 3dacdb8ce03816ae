SELECT * FROM feed_config ORDER BY config_id
