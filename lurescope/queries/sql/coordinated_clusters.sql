WITH signals AS (
    SELECT *,
        least(1, ln((cluster_size + 1) / 3) / ln((p95 + 1) / 3)) AS s_size,
        least(1, (authors - 1) / 4) AS s_spread,
        least(1, (platforms - 1) / 3) AS s_reach,
        least(1, 24 / (window_hours + 1)) AS s_compact,
        least(1, (signature_term_count - 1) / 5) AS s_richness
    FROM narrative_cluster_stats
    CROSS JOIN (SELECT greatest(4, quantile_cont(cluster_size, 0.95)) AS p95 FROM narrative_cluster_stats)
    WHERE cluster_size >= 4 AND authors >= 3 AND signature_term_count >= 2 AND window_hours <= 72
)
SELECT narrative_signature, cluster_size, authors, platforms, window_hours, signature_term_count,
    0.40 * s_size + 0.35 * s_spread + 0.15 * s_reach + 0.10 * s_compact AS coordination_risk,
    0.35 * s_spread + 0.25 * s_compact + 0.20 * s_size + 0.10 * s_richness + 0.10 AS cluster_confidence_score
FROM signals
