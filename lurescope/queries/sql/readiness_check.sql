SELECT case_no, category, expected_behavior, is_suspicious = (expected_behavior = 'Review/High') AS passed, risk_score,
    risk_band, evidence_level, top_reasons, psychological_triggers, left(text, 180) AS text_preview
FROM message_verdicts__bare_messages__scenario_texts
