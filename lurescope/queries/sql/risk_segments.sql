SELECT language, platform_domain, primary_theme,
    row_number() OVER (ORDER BY count(*) DESC, round(avg(risk_score), 9) DESC, language, platform_domain, primary_theme) AS place,
    count(*) AS suspicious_posts, count(*) FILTER (is_high) AS high_posts, count(*) FILTER (is_review) AS review_posts,
    avg(risk_score) AS avg_risk, count(DISTINCT author_hash) AS unique_authors, count(DISTINCT narrative_signature) AS narratives
FROM scored WHERE is_suspicious GROUP BY language, platform_domain, primary_theme
