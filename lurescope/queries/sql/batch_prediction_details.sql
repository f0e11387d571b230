SELECT test_id, id AS source_row, 'text' AS source_column, text AS original_text, label, risk_band,
    published_risk AS risk_score, round_even(round(organic_score * 1e9) / 1e5, 0) / 1e4 AS organic_score, evidence_level,
    NULL::DOUBLE AS nlp_text_risk, false AS nlp_model_used, top_reasons, psychological_triggers,
    round_even(round(c.content_risk * 1e9) / 1e5, 0) / 1e4 AS content_risk,
    round_even(round(author_risk * 1e9) / 1e5, 0) / 1e4 AS author_risk,
    round_even(round(coordination_risk * 1e9) / 1e5, 0) / 1e4 AS coordination_risk,
    NULL::DOUBLE AS nlp_raw_text_risk,
    round(c.content_risk, 9) >= 0.20 OR round(punctuation_density, 9) >= 0.015 OR round(uppercase_ratio, 9) >= 0.12
        OR call_to_action_count + link_signal_density + scam_signal_count > 0 AS nlp_support_allowed,
    narrative_signature, char_len, word_count, link_signal_density, call_to_action_count, scam_signal_count,
    'lurescope-rules-1' AS model_version
FROM message_verdicts__batch_messages JOIN content_scores__batch_messages c USING (id)
