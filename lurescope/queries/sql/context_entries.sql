SELECT 'author_stats' AS context_table, author_hash AS context_key, post_count AS posts, author_risk AS score,
    coalesce(array_to_string(author_list, ';'), '') AS reasons
FROM author_evidence
UNION ALL
SELECT 'coordination_stats', narrative_signature, cluster_size, e.coordination_risk, array_to_string(cluster_list, ';')
FROM cluster_evidence e JOIN coordinated_clusters USING (narrative_signature)
