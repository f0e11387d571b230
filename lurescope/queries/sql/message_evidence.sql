SELECT m.*, narrative_signature, content_risk, author_risk, coordination_risk, author_list, cluster_list,
    author_risk IS NOT NULL AS uses_author,
    CASE WHEN coordination_risk IS NOT NULL THEN 'coordination_supported'
        WHEN concat(m.language, m.url, m.author_hash, m.date, m.english_keywords) != '' THEN 'metadata_supported'
        ELSE 'text_only' END AS evidence_level
FROM SUBJECT m
JOIN signatures__SUBJECT USING (id)
JOIN content_scores__SUBJECT USING (id)
LEFT JOIN author_evidence USING (author_hash)
LEFT JOIN cluster_evidence USING (narrative_signature)
