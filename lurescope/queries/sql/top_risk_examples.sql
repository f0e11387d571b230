SELECT row_number() OVER (ORDER BY settled DESC, round(coordination_risk, 9) DESC, round(author_risk, 9) DESC, post_id)::INT
        AS place,
    post_id, risk_score, risk_band, content_risk, author_risk, coordination_risk, reason_codes, language, platform_domain,
    author_hash, original_text
FROM explained WHERE stripped_char_len >= 20 QUALIFY place <= 20
