SELECT row_number() OVER (ORDER BY round(cluster_confidence_score, 9) DESC, round(coordination_risk, 9) DESC,
        c.cluster_size DESC, narrative_signature)::INT AS place,
    narrative_signature, cluster_confidence_score, coordination_risk, c.cluster_size, c.authors, c.platforms, languages,
    c.window_hours, c.signature_term_count, example_text
FROM coordinated_clusters c JOIN narrative_cluster_stats USING (narrative_signature)
QUALIFY place <= 100
