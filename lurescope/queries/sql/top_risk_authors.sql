WITH outcomes AS (
    SELECT author_hash, count(*) AS post_count, count(*) FILTER (is_high) AS high_posts,
        count(*) FILTER (is_review) AS review_posts, count(*) FILTER (is_suspicious) AS review_high_posts,
        avg(is_suspicious::INT) AS review_high_share, avg(risk_score) AS avg_risk, max(risk_score) AS max_risk,
        left(arg_min(trimmed_text, post_id), 220) AS example_text
    FROM scored WHERE known_author IS NOT NULL GROUP BY author_hash
)
SELECT row_number() OVER (ORDER BY round(author_risk, 9) DESC, high_posts DESC, review_high_posts DESC,
        round(avg_risk, 9) DESC, author_hash)::INT AS place,
    outcomes.* EXCLUDE (example_text), author_risk, author_volume_risk, author_burst_risk, author_repeat_risk,
    author_low_theme_diversity_risk, platforms, themes, languages, example_text
FROM outcomes JOIN author_risk_scores USING (author_hash) JOIN author_activity_stats USING (author_hash)
QUALIFY place <= 100
