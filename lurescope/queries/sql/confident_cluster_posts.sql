SELECT post_id, narrative_signature,
    row_number() OVER (PARTITION BY narrative_signature ORDER BY date_ts NULLS LAST, post_id) AS member_no,
    author_hash, platform_domain,
    (epoch_us(date_ts) - epoch_us(min(date_ts) OVER (PARTITION BY narrative_signature))) / 1e6 AS seconds_after_first,
    risk_score, risk_band
FROM scored JOIN coordinated_clusters c USING (narrative_signature)
WHERE round(c.coordination_risk, 9) >= 0.65 AND round(cluster_confidence_score, 9) >= 0.80
