SELECT post_id, risk_score, risk_band, organic_score, label, reason_codes, content_risk, author_risk, e.coordination_risk,
    language, platform_domain, primary_theme, author_hash, date, narrative_signature, cluster_size,
    authors AS cluster_authors, platforms AS cluster_platforms, window_hours AS cluster_window_hours,
    c.signature_term_count, cluster_confidence_score, stripped_char_len, english_keywords,
    left(original_text, 350) AS original_text_preview
FROM explained e LEFT JOIN coordinated_clusters c USING (narrative_signature)
