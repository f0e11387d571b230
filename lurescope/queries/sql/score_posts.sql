SELECT post_id, content_risk, author_risk, coordination_risk, risk_score, organic_score, risk_band, label FROM scored
