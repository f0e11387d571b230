SELECT hour_start, h.posts, suspicious_share, high_posts / h.posts AS high_share,
    if(suspicious_deviation > 1e-12, (suspicious_share - suspicious_mean) / suspicious_deviation, 0) AS suspicious_share_zscore,
    if(high_deviation > 1e-12, (high_share - high_mean) / high_deviation, 0) AS high_share_zscore,
    greatest(suspicious_share_zscore, high_share_zscore) AS burst_score,
    if(round(burst_score, 9) >= 2 AND h.posts >= 100, 'Campaign Burst', 'Normal') AS burst_label
FROM hourly_risk h CROSS JOIN usual_hour
