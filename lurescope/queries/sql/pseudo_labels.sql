SELECT post_id, if(settled >= 0.65, 'positive', 'negative') AS pseudo_label, risk_score
FROM explained
WHERE stripped_char_len >= 35 AND text_signature != ''
    AND (settled >= 0.65 AND has_strong_reason OR settled <= 0.20 AND list_contains(codes, 'LOW_CONTENT_RISK'))
