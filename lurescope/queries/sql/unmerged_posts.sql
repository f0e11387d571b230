SELECT * FROM posts SEMI JOIN (SELECT post_id FROM cleaned_posts WHERE date_ts < TIMESTAMP '2025-03-12') USING (post_id)
