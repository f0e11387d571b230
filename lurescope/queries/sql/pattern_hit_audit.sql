SELECT pattern_id, group_name, count(post_id) AS matched_posts, count(*) FILTER (scam_signal_count = 1) AS sole_posts,
    count(*) FILTER (is_suspicious) AS suspicious_posts, count(*) FILTER (is_high) AS high_posts, avg(risk_score) AS avg_risk
FROM lure_patterns
LEFT JOIN pattern_hits__post_texts USING (pattern_id, group_name)
LEFT JOIN scored ON post_id = id
LEFT JOIN lure_pattern_counts USING (post_id)
GROUP BY ALL
