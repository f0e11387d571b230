SELECT depth, language, platform_domain, primary_theme, count(*) AS posts, count(*) FILTER (is_high) AS high_posts,
    count(*) FILTER (is_review) AS review_posts, avg(is_suspicious::INT) AS suspicious_share,
    avg(risk_score) AS avg_risk, max(risk_score) AS max_risk
FROM drill_down_posts GROUP BY ALL
