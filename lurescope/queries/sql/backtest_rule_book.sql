SELECT post_id, b.risk_score AS previous_risk, b.risk_band AS previous_band, a.risk_score, a.risk_band,
    concat_ws(';',
        if(abs(a.content_risk - b.content_risk) > 1e-9, 'content', NULL),
        if(abs(a.author_risk - b.author_risk) > 1e-9, 'author', NULL),
        if(abs(a.coordination_risk - b.coordination_risk) > 1e-9, 'coordination', NULL)
    ) AS moved_parts,
    coalesce(array_to_string([code FOR code IN a.codes IF NOT list_contains(b.codes, code)], ';'), '') AS gained_reasons,
    coalesce(array_to_string([code FOR code IN b.codes IF NOT list_contains(a.codes, code)], ';'), '') AS lost_reasons
FROM explained_under_older b JOIN explained a USING (post_id)
WHERE abs(a.risk_score - b.risk_score) > 1e-9 OR a.codes != b.codes
