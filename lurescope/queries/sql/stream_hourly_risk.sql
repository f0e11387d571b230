SELECT date_trunc('hour', date_ts) AS hour_start, platform_domain, count(*) AS posts,
    count(*) FILTER (is_suspicious) AS suspicious_posts, count(*) FILTER (is_high) AS high_posts,
    avg(risk_score) AS avg_risk, avg(is_suspicious::INT) AS suspicious_share
FROM message_verdicts__feed_messages WHERE date_ts IS NOT NULL GROUP BY ALL
