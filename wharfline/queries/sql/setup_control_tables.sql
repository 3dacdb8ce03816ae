SELECT * EXCLUDE (upload_id, uploaded_at),
    TIMESTAMPTZ '2025-03-06 00:00:00+00' AS created_timestamp, created_timestamp AS updated_timestamp
FROM accepted_rows
QUALIFY rank() OVER (ORDER BY uploaded_at DESC, upload_id DESC) = 1
