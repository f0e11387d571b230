-- The posts in the shape that the text templates read.
SELECT post_id AS id, original_text AS text, english_keywords, sentiment FROM posts
