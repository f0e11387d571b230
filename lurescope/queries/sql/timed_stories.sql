SELECT * FROM story_posts WHERE date_ts IS NOT NULL AND NOT is_weak AND signature_term_count >= 2
