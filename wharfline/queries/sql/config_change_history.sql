WITH versions AS (
    SELECT * FROM accepted_rows
    UNION ALL BY NAME SELECT * EXCLUDE (created_timestamp, updated_timestamp) FROM feed_config
), steps AS (
    SELECT upload_id, config_id, uploaded_at AS valid_from, lead(uploaded_at) OVER in_order AS valid_to,
        to_json(versions) AS newer, lag(to_json(versions)) OVER in_order AS older
    FROM versions WINDOW in_order AS (PARTITION BY config_id ORDER BY uploaded_at NULLS FIRST, upload_id)
), compared AS (
    SELECT *, list_sort(list_filter(
        json_keys(newer)[4:], lambda name: json_extract(newer, name) != json_extract(older, name))) AS changed_columns
    FROM steps WHERE upload_id IS NOT NULL
)
SELECT upload_id, config_id,
    CASE WHEN older IS NULL THEN 'INSERT' WHEN changed_columns = [] THEN 'UNCHANGED' ELSE 'UPDATE' END AS action,
    changed_columns, valid_from, valid_to
FROM compared
