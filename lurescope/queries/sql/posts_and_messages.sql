-- The history and the feed as one table of posts, each with the time from which it is known.
SELECT * REPLACE (row_number() OVER (ORDER BY known_since, post_id) AS post_id) FROM (
    SELECT *, '-infinity'::TIMESTAMP AS known_since FROM posts
    UNION ALL BY NAME
    SELECT DISTINCT message_id AS post_id, text AS original_text, language, url, author_hash, date, english_keywords,
        make_timestamp(epoch_us(received_at)) AS known_since
    FROM live_posts
)
