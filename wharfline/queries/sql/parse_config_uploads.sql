SELECT * EXCLUDE (uploaded_at) FROM upload_rows
