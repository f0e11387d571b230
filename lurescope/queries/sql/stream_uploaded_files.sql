SELECT file_id, if(read_mode = 'missing_column', read_mode, status) AS status, rows_read, count(label) AS texts_scored,
    count(*) FILTER (risk_band = 'Review') AS review_count, count(*) FILTER (risk_band = 'High') AS high_count,
    coalesce(avg(label), 0) AS risk_score_mean
FROM validate_uploaded_files
LEFT JOIN resolve_upload_columns USING (file_id)
LEFT JOIN score_uploaded_files USING (file_id)
GROUP BY ALL
