SELECT upload_id, config_id, column_name, rule, bad_value FROM broken_rules
