WITH entries(board, size, entry, metric_value, tie_break) AS (
    SELECT 'language', 15, language, manipulative_posts::DOUBLE, manipulative_rate FROM language_risk_share
    WHERE total_posts >= (SELECT greatest(100, count(*) // 2000) FROM posts)
    UNION ALL SELECT 'segment', 12, language || ' | ' || platform_domain, suspicious_posts, 0 FROM risk_map
    UNION ALL SELECT 'platform', 12, platform_domain, risk_index, 0 FROM platform_risk_index WHERE sufficient_sample
    UNION ALL SELECT 'author', 12, author_hash, author_risk, post_count FROM author_risk_scores WHERE TRIMMED(author_hash) != ''
)
SELECT board, row_number() OVER (PARTITION BY board ORDER BY round(metric_value, 9) DESC, tie_break DESC, entry)::INT AS place,
    entry, metric_value
FROM entries QUALIFY place <= size
