SELECT id AS doc_id, word_count, repetition_ratio, narrative_signature, content_risk AS risk_score,
    CASE WHEN round(content_risk, 9) >= 0.65 THEN 'High' WHEN round(content_risk, 9) >= 0.45 THEN 'Review' ELSE 'Low' END
        AS risk_band,
    array_to_string((content_list || if(round(content_risk, 9) < 0.35 AND content_list != ['LOW_CONTENT_RISK'],
        ['LOW_OVERALL_RISK'], []))[:8], ';') AS reason_codes
FROM content_scores__document_texts
JOIN content_codes__document_texts USING (id)
JOIN signatures__document_texts USING (id)
