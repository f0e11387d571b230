SELECT row_number() OVER (ORDER BY line_id) AS id, nullif(TRIMMED(test_id), '') AS test_id, TRIMMED(text) AS text,
    TRIMMED(lang) AS language, TRIMMED(link) AS url, TRIMMED(account) AS author_hash, TRIMMED(created_at) AS date,
    TRIMMED(keywords) AS english_keywords, 0e0 AS sentiment
FROM batch_texts
