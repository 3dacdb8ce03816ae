SELECT 'SHADOWED' AS conflict, matches.config_id, claimed.config_id AS other_config_id, count(*) AS files
FROM matches JOIN claimed USING (file_path)
WHERE matches.is_active AND matches.config_id != claimed.config_id
GROUP BY ALL
UNION ALL
SELECT 'OVERWRITTEN', feeds.config_id, max(other.config_id), NULL
FROM feeds JOIN feeds other USING (target)
WHERE feeds.is_active AND other.is_active AND other.mode = 'OVERWRITE' AND other.config_id != feeds.config_id
GROUP BY feeds.config_id
