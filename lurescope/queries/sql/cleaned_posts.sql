SELECT post_id, coalesce(original_text, '') AS original_text, coalesce(english_keywords, '') AS english_keywords,
    coalesce(author_hash, '') AS author_hash, coalesce(lower(language), 'unknown') AS language,
    coalesce(primary_theme, 'unknown') AS primary_theme, platform_domain, date_ts, date,
    if(TRIMMED(author_hash) = '', NULL, author_hash) AS known_author,
    TRIMMED(original_text) AS trimmed_text
FROM origins__posts
