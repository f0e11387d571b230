SELECT *, array_to_string((content_list
    || coalesce(author_list, if(author_hash != '', ['AUTHOR_NOT_SEEN_IN_CONTEXT'], []))
    || coalesce(cluster_list, if(english_keywords != '', ['NARRATIVE_NOT_SEEN_IN_CONTEXT'], []))
    || if(evidence_level = 'text_only', ['TEXT_ONLY_METADATA_UNAVAILABLE'], []))[:8], ';') AS top_reasons,
    round_even(round(risk_score * 1e9) / 1e5, 0) / 1e4 AS published_risk
FROM verdicts__message_evidence__SUBJECT JOIN content_codes__SUBJECT USING (id)
