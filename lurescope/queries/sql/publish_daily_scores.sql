SELECT coalesce(strftime(date_ts, '%Y-%m-%d'), 'undated') AS post_day, count(*) AS posts,
    count(*) FILTER (is_suspicious) AS suspicious_posts, count(*) FILTER (is_high) AS high_posts,
    avg(risk_score) AS avg_risk, suspicious_posts / count(*) AS suspicious_share
FROM scored GROUP BY post_day
