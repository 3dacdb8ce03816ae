SELECT file_path,
    CASE WHEN folder NOT IN (SELECT folder_path FROM landing_folders WHERE listable) THEN 'FOLDER_NOT_LISTABLE'
         WHEN file_path IN (SELECT file_path FROM matches) THEN 'FEED_INACTIVE'
         WHEN folder IN (SELECT folder FROM feeds) THEN 'NAME_NOT_MATCHED'
         ELSE 'NO_FEED' END AS reason,
    size_bytes, uploaded_by,
    floor((epoch_us(TIMESTAMP '2025-03-06') - epoch_us(modified_at)) / 3600e6)::bigint AS age_hours
FROM waiting ANTI JOIN claimed USING (file_path)
