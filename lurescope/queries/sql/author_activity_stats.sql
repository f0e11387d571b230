SELECT author_hash, count(*) AS post_count, count(DISTINCT platform_domain) AS platforms,
    count(DISTINCT primary_theme) AS themes, count(DISTINCT language) AS languages,
    count(DISTINCT text_signature) AS text_signatures, count(DISTINCT keyword_signature) AS keyword_signatures,
    median(gap_seconds) AS median_gap_seconds, count(*) FILTER (is_burst) AS burst_pairs
FROM story_posts JOIN author_post_gaps USING (post_id, author_hash) GROUP BY author_hash
