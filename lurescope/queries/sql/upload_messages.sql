SELECT concat_ws('/', file_id, source_row, column_no) AS id, *, 0e0 AS sentiment FROM extract_upload_texts
