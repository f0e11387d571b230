SELECT post_id, a.risk_score IS NULL AS expired, b.risk_score AS previous_risk, b.risk_band AS previous_band,
    a.author_risk, a.coordination_risk, a.risk_score, a.risk_band
FROM score_posts b LEFT JOIN score_posts_under_retained a USING (post_id)
