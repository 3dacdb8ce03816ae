WITH RECURSIVE mentions AS (
    SELECT DISTINCT _source_file_path AS file, min(_source_file_path) OVER (PARTITION BY order_id) AS hub
    FROM bronze_orders WHERE order_id IS NOT NULL
), links (file, other) AS MATERIALIZED (
    SELECT file, hub FROM mentions UNION SELECT hub, file FROM mentions
), labels (file, label) USING KEY (file) AS (
    SELECT DISTINCT _source_file_path, _source_file_path FROM bronze_orders
    UNION ALL
    SELECT other, min(labels.label)
    FROM labels JOIN links USING (file) JOIN recurring.labels known ON known.file = other
    WHERE labels.label < known.label
    GROUP BY other
)
SELECT file AS _source_file_path, label AS group_path, count(*) OVER (PARTITION BY label) AS group_files FROM labels
