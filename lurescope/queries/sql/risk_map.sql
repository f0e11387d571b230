SELECT language, platform_domain, count(*) AS suspicious_posts, count(*) FILTER (is_high) AS high_posts,
    count(*) FILTER (is_review) AS review_posts, avg(risk_score) AS avg_risk, max(risk_score) AS max_risk
FROM scored WHERE is_suspicious GROUP BY ALL
