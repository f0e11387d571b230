WITH winners AS (
    SELECT *, greatest(risk_score, coordination_risk) AS presentation_priority
    FROM explained
    WHERE stripped_char_len >= 35 AND NOT is_weak AND text_signature != '' AND has_strong_reason
        AND round(presentation_priority, 9) >= 0.55
    QUALIFY row_number() OVER (PARTITION BY narrative_signature, platform_domain, language
        ORDER BY round(presentation_priority, 9) DESC, post_id) = 1
)
SELECT row_number() OVER (ORDER BY settled DESC, post_id)::INT AS place, post_id, risk_score, presentation_priority,
    risk_band, reason_codes, narrative_signature, platform_domain, language, left(original_text, 350) AS original_text_preview
FROM winners QUALIFY place <= 10
