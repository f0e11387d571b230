-- Every scored post once per level of the drill-down.
SELECT depth::INT AS depth, if(depth >= 1, language, '(all)') AS language,
    if(depth >= 2, platform_domain, '(all)') AS platform_domain, if(depth >= 3, primary_theme, '(all)') AS primary_theme,
    author_hash, narrative_signature, risk_score, is_high, is_review, is_suspicious
FROM scored CROSS JOIN range(4) AS levels(depth)
