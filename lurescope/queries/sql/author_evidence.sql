SELECT author_hash, post_count, author_risk, list_filter([
    if(round(author_volume_risk, 9) >= 0.6, 'HIGH_AUTHOR_VOLUME', NULL),
    if(round(author_burst_risk, 9) >= 0.4, 'BURST_POSTING_WITHIN_5_MIN', NULL),
    if(round(author_repeat_risk, 9) >= 0.5, 'AUTHOR_REPEATS_TEXT_OR_KEYWORDS', NULL),
    if(round(author_low_theme_diversity_risk, 9) >= 0.7, 'LOW_AUTHOR_TOPIC_DIVERSITY', NULL)
], lambda code: code IS NOT NULL) AS author_list
FROM author_risk_scores
