upload_fields AS (
    SELECT upload_id, uploaded_at, list_transform(
        regexp_extract_all(',' || line, ',((?:"(?:[^"\\]|\\.?)*)?[^,]*)', 1),
        lambda field: nullif(replace(regexp_replace(field, '^"(.*?)"?$', '\1'), '\"', '"'), '')
    ) AS f
    FROM (
        SELECT upload_id, uploaded_at, unnest(list_filter(
            regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '[\r\n]'),
            lambda line: regexp_matches(line, '\S'))[2:]) AS line
        FROM config_uploads
    )
),
-- Every line of every config file, typed and standardised.
upload_rows AS (
    SELECT upload_id, uploaded_at,
        if(f[1] SIMILAR TO '[+-]?\d+', try_cast(f[1] AS bigint), NULL) AS config_id,
        upper(trim(f[2], ' ')) AS source_name, f[3] AS file_name_pattern,
        upper(trim(f[4], ' ')) AS file_format, upper(trim(f[5], ' ')) AS delimiter_name,
        flags[lower(f[6])] AS header_flag, flags[lower(f[7])] AS infer_schema_flag,
        trim(f[8], ' ') AS source_path, f[9] AS target_catalog, f[10] AS target_schema, f[11] AS target_table,
        upper(trim(f[12], ' ')) AS load_type, trim(f[13], ' ') AS archive_path, trim(f[14], ' ') AS error_path,
        flags[lower(f[15])] AS active_flag
    FROM (SELECT *, MAP {'true': true, 'false': false} AS flags FROM upload_fields)
),
cleaned_rows AS (
    SELECT * FROM upload_rows QUALIFY row_number() OVER (PARTITION BY upload_id, config_id ORDER BY upload_rows) = 1
),
broken_rules AS (
    SELECT upload_id, config_id, 'REQUIRED' AS rule, NULL AS bad_value, unnest(list_filter(
        ['config_id', 'source_name', 'file_name_pattern', 'file_format', 'source_path',
         'target_catalog', 'target_schema', 'target_table', 'load_type'],
        lambda name: json_type(json_extract(as_json, name)) = 'NULL')) AS column_name
    FROM (SELECT *, to_json(cleaned_rows) AS as_json FROM cleaned_rows)
    UNION ALL
    SELECT upload_id, config_id, 'ALLOWED_VALUES', load_type, 'load_type'
    FROM cleaned_rows WHERE load_type NOT IN ('APPEND', 'OVERWRITE')
),
accepted_rows AS (
    SELECT * FROM cleaned_rows WHERE upload_id NOT IN (SELECT upload_id FROM broken_rules)
),
-- The config table once every accepted upload has been applied.
registered AS (
    SELECT * FROM feed_config WHERE config_id NOT IN (SELECT config_id FROM accepted_rows)
    UNION ALL
    SELECT accepted_rows.* EXCLUDE (upload_id, uploaded_at),
        coalesce(created_timestamp, min(uploaded_at) OVER (PARTITION BY config_id)), uploaded_at
    FROM accepted_rows LEFT JOIN feed_config USING (config_id)
    QUALIFY row_number() OVER (PARTITION BY config_id ORDER BY uploaded_at DESC, upload_id DESC) = 1
)
