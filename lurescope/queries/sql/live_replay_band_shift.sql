WITH bands(name) AS (VALUES ('Low'), ('Review'), ('High')), pairs AS (
    SELECT b.risk_band AS batch_band, l.risk_band AS live_band, b.risk_score AS batch_risk, l.risk_score AS live_risk
    FROM scored b JOIN verdicts__message_evidence__replayed_posts l ON l.id = b.post_id
)
SELECT batch_band, live_band, count(batch_risk) AS posts, avg(batch_risk) AS avg_batch_risk, avg(live_risk) AS avg_live_risk
FROM bands a(batch_band) CROSS JOIN bands b(live_band) LEFT JOIN pairs USING (batch_band, live_band) GROUP BY ALL
