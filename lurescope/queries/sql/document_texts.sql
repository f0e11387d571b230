SELECT doc_id AS id, text, '' AS english_keywords, 0e0 AS sentiment FROM documents
