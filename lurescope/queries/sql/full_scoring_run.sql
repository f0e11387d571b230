SELECT scored_posts, high_posts, suspicious_posts - high_posts AS review_posts, suspicious_posts, suspicious_share, high_share,
    (SELECT count(*) FROM author_risk_scores) AS authors,
    (SELECT count(*) FROM coordinated_clusters) AS clusters,
    (SELECT count(*) FROM campaign_burst_hours WHERE burst_label = 'Campaign Burst') AS burst_hours,
    (SELECT least(count(*) FILTER (pseudo_label = 'positive'), count(*) FILTER (pseudo_label = 'negative')) >= 50
        FROM pseudo_labels) AS model_trained,
    readiness_passed
FROM evidence_scorecard
