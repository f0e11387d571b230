WITH stages AS (
    SELECT list(f.posts ORDER BY stage_no) AS counts, list(post_share ORDER BY stage_no) AS shares FROM risk_funnel f
), platform AS (
    SELECT * FROM platform_risk_index WHERE sufficient_sample
    ORDER BY round(risk_index, 9) DESC, high_posts + review_posts DESC, platform_domain LIMIT 1
)
SELECT counts[1] AS scored_posts, counts[2] AS suspicious_posts, shares[2] AS suspicious_share,
    counts[3] AS high_posts, shares[3] AS high_share,
    (SELECT high_post_share FROM evidence_quality WHERE evidence = 'non_empty') AS high_non_empty_share,
    (SELECT high_post_share FROM evidence_quality WHERE evidence = 'strong_reason') AS high_strong_share,
    counts[5] AS strong_high_posts,
    coalesce((SELECT platform_domain FROM platform), 'none') AS top_platform,
    coalesce((SELECT risk_index FROM platform), 0) AS top_platform_index,
    coalesce((SELECT concat_ws(' / ', language, platform_domain, primary_theme) FROM risk_segments WHERE place = 1), 'none')
        AS top_segment,
    coalesce((SELECT s.suspicious_posts FROM risk_segments s WHERE place = 1), 0) AS top_segment_posts,
    (SELECT count(DISTINCT narrative_signature) FROM confident_cluster_posts) AS confident_clusters,
    (SELECT count(*) FILTER (passed) FROM readiness_check) AS readiness_passed,
    (SELECT count(*) FROM readiness_check) AS readiness_total
FROM stages
