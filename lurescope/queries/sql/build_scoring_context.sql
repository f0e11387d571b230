SELECT 'author_stats' AS context_table, author_hash AS context_key, post_count AS posts, author_risk AS risk
FROM author_risk_scores
UNION ALL
SELECT 'coordination_stats', narrative_signature, cluster_size, coordination_risk FROM coordinated_clusters
