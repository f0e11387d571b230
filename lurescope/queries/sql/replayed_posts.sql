SELECT post_id AS id, original_text AS text, language, url, author_hash, date, english_keywords, 0e0 AS sentiment FROM posts
