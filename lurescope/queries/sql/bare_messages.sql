-- A table with id and text, as messages without any metadata.
SELECT *, '' AS language, '' AS url, '' AS author_hash, '' AS date, '' AS english_keywords, 0e0 AS sentiment FROM SUBJECT
