SELECT language, count(*) AS total_posts, count(*) FILTER (is_high) AS manipulative_posts,
    count(*) FILTER (is_review) AS review_posts, count(*) FILTER (is_suspicious) AS review_high_posts,
    avg(risk_score) AS avg_risk, manipulative_posts / total_posts AS manipulative_rate,
    review_high_posts / total_posts AS review_high_rate
FROM scored GROUP BY language
