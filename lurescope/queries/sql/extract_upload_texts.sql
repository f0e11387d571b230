WITH cells AS (
    SELECT *, TRIMMED(cell) AS text FROM parse_uploaded_files JOIN resolve_upload_columns USING (file_id)
), own AS (
    SELECT file_id, source_row, read_mode = 'one_column' AS counts,
        max(text) FILTER (column_no = id_col) AS test_id, max(text) FILTER (column_no = language_col) AS language,
        max(text) FILTER (column_no = url_col) AS url, max(text) FILTER (column_no = author_col) AS author,
        max(text) FILTER (column_no = date_col) AS date, max(text) FILTER (column_no = keywords_col) AS keywords
    FROM cells WHERE text != '' GROUP BY ALL
)
SELECT file_id, source_row, column_no, test_id, text,
    coalesce(if(counts, own.language, NULL), nullif(default_meta.language, '')) AS language,
    coalesce(if(counts, own.url, NULL), nullif(default_meta.url, '')) AS url,
    coalesce(if(counts, own.author, NULL), nullif(default_meta.author_hash, '')) AS author_hash,
    coalesce(if(counts, own.date, NULL), nullif(default_meta.date, '')) AS date,
    coalesce(if(counts, own.keywords, NULL), nullif(default_meta.english_keywords, '')) AS english_keywords
FROM cells LEFT JOIN own USING (file_id, source_row) JOIN upload_files USING (file_id)
WHERE column_no = text_col OR read_mode = 'all_cells' AND text != ''
    AND NOT list_contains([id_col, language_col, url_col, author_col, date_col, keywords_col], column_no)
