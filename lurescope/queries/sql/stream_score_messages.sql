SELECT message_id, risk_score, risk_band, label, evidence_level, top_reasons, psychological_triggers
FROM message_verdicts__feed_messages
