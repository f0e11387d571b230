SELECT * FROM posts ANTI JOIN (SELECT post_id FROM cleaned_posts WHERE date_ts < TIMESTAMP '2025-03-08') USING (post_id)
