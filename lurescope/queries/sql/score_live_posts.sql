SELECT message_id, content_risk, author_risk, coordination_risk, risk_score, organic_score, risk_band, label, evidence_level
FROM message_verdicts__feed_messages
