SELECT author_hash, count(*) AS author_post_count_full, count(DISTINCT url) AS author_url_nunique_full,
    count(DISTINCT primary_theme) AS author_theme_nunique_full, count(DISTINCT language) AS author_language_nunique_full
FROM posts WHERE author_hash != '' GROUP BY ALL
