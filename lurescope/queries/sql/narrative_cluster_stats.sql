SELECT narrative_signature, count(*) AS cluster_size, count(DISTINCT known_author) AS authors,
    count(DISTINCT platform_domain) AS platforms, count(DISTINCT language) AS languages,
    count(DISTINCT primary_theme) AS themes, min(date_ts) AS first_seen, max(date_ts) AS last_seen,
    coalesce((epoch_us(last_seen) - epoch_us(first_seen)) / 3600e6, 0) AS window_hours,
    signature_term_count, left(arg_min(trimmed_text, post_id), 220) AS example_text
FROM story_posts WHERE NOT is_weak GROUP BY narrative_signature, signature_term_count
