WITH usable AS (
    SELECT * FROM explained WHERE stripped_char_len BETWEEN 35 AND 500 AND text_signature != ''
), financial AS (
    SELECT post_id, narrative_signature FROM usable
    WHERE list_has_any(codes, ['FINANCIAL_OR_CRYPTO_BAIT', 'TRADING_BOT_BAIT', 'MARKET_MANIPULATION_BAIT'])
    ORDER BY settled DESC, round(content_risk, 9) DESC, post_id LIMIT 1
), coordination AS (
    SELECT post_id FROM explained e JOIN top_clusters USING (narrative_signature)
    WHERE place = 1 AND round(cluster_confidence_score, 9) >= 0.80
    ORDER BY round(greatest(risk_score, e.coordination_risk), 9) DESC, post_id LIMIT 1
), psychological AS (
    SELECT post_id FROM usable
    JOIN (VALUES ('FOMO_TRIGGER', 4), ('LOSS_AVERSION_TRIGGER', 3), ('AUTHORITY_IMPERSONATION', 2), ('SOCIAL_PROOF_TRIGGER', 1))
        AS priorities(code, priority) ON list_contains(codes, code)
    WHERE narrative_signature NOT IN (SELECT narrative_signature FROM financial)
    ORDER BY priority DESC, settled DESC, round(content_risk, 9) DESC, post_id LIMIT 1
), picks AS (
    SELECT 'financial' AS case_kind, post_id FROM financial
    UNION ALL SELECT 'coordination', post_id FROM coordination
    UNION ALL SELECT 'psychological', post_id FROM psychological
)
SELECT case_kind, post_id, risk_score, reason_codes, narrative_signature,
    if(length(line) > 420, left(line, 417) || '...', line) AS text_preview
FROM picks
JOIN (SELECT *, regexp_replace(trimmed_text, '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g') AS line FROM explained) USING (post_id)
