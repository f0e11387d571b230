WITH levels AS (
    SELECT greatest(quantile_cont(post_count, 0.75), 1) AS p75, greatest(quantile_cont(post_count, 0.95), p75 + 1) AS p95
    FROM author_activity_stats
)
SELECT author_hash, post_count,
    least(1, greatest(0, (post_count - p75) / (p95 - p75))) AS author_volume_risk,
    burst_pairs / greatest(post_count - 1, 1) AS author_burst_risk,
    1 - least(text_signatures, keyword_signatures) / post_count AS author_repeat_risk,
    1 - themes / post_count AS author_low_theme_diversity_risk,
    (0.35 * author_volume_risk + 0.25 * author_burst_risk + 0.25 * author_repeat_risk
        + 0.15 * author_low_theme_diversity_risk) * if(post_count < 3, 0.6, 1) AS author_risk
FROM author_activity_stats CROSS JOIN levels
