SELECT date_trunc('hour', date_ts) AS hour_start, count(*) AS posts, count(*) FILTER (is_suspicious) AS suspicious_posts,
    count(*) FILTER (is_high) AS high_posts, avg(risk_score) AS avg_risk, suspicious_posts / count(*) AS suspicious_share
FROM scored WHERE date_ts IS NOT NULL GROUP BY hour_start
