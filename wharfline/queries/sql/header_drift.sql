WITH headers AS (
    SELECT file_path, config_id, modified_at, list_transform(names, lambda name: lower(name)) AS newer
    FROM deliveries JOIN csv_headers USING (body) WHERE header_flag
), steps AS (
    SELECT *, lag(file_path) OVER in_order AS previous_path, lag(newer) OVER in_order AS older
    FROM headers WINDOW in_order AS (PARTITION BY config_id ORDER BY modified_at, file_path)
)
SELECT file_path, config_id, previous_path,
    list_sort(list_distinct(list_filter(newer, lambda name: name NOT IN older))) AS added,
    list_sort(list_distinct(list_filter(older, lambda name: name NOT IN newer))) AS dropped,
    list_filter(newer, lambda name, i: name IN older AND list_position(newer, name) = i)
        != list_filter(older, lambda name, i: name IN newer AND list_position(older, name) = i) AS reordered
FROM steps WHERE newer != older
