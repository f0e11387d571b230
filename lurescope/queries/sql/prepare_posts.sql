SELECT post_id, original_text, english_keywords, author_hash, language, primary_theme, platform_domain, date_ts,
    narrative_signature
FROM story_posts
