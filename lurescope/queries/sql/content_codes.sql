WITH lures AS (
    SELECT id, list(reason_code ORDER BY reason_rank) AS lure_codes,
        string_agg(group_name, ';' ORDER BY trigger_rank) FILTER (trigger_rank IS NOT NULL) AS trigger_names,
        sum(hits) FILTER (trigger_rank IS NOT NULL) AS trigger_hits
    FROM (SELECT id, group_name, count(*) AS hits FROM pattern_hits__SUBJECT GROUP BY ALL)
    JOIN lure_groups USING (group_name) GROUP BY id
), listed AS (
    SELECT id, trigger_names, trigger_hits, list_filter([
        CASE WHEN stripped_char_len = 0 THEN 'EMPTY_TEXT' WHEN stripped_char_len <= 3 THEN 'SHORT_TEXT_LOW_EVIDENCE'
            WHEN stripped_char_len <= 23 THEN 'VERY_SHORT_TEXT' WHEN stripped_char_len > 700 THEN 'VERY_LONG_TEXT' END,
        if(word_count >= 3 AND (round(repetition_ratio, 9) >= 0.45 OR round(max_token_share, 9) >= 0.35),
            'HIGH_TOKEN_REPETITION', NULL),
        if(round(link_signal_density, 9) >= 0.22, 'LINK_HASHTAG_MENTION_DENSE', NULL),
        if(url_only_or_link_only, 'URL_ONLY_OR_LINK_ONLY', NULL),
        if(round(uppercase_ratio, 9) >= 0.55 AND word_count >= 5, 'HIGH_UPPERCASE_RATIO', NULL),
        if(round(punctuation_density, 9) >= 0.04, 'PUNCTUATION_BURST', NULL),
        if(round(sentiment_abs, 9) >= 0.85, 'EXTREME_SENTIMENT', NULL),
        if(call_to_action_count >= 2, 'CALL_TO_ACTION_LANGUAGE', NULL)
    ] || coalesce(lure_codes, []) || [if(repeated_char_run, 'REPEATED_CHARACTER_RUN', NULL)],
    lambda code: code IS NOT NULL) AS fired
    FROM content_scores__SUBJECT LEFT JOIN lures USING (id)
)
SELECT id, if(len(fired) = 0, ['LOW_CONTENT_RISK'], fired) AS content_list,
    coalesce(trigger_names, '') AS psychological_triggers, coalesce(trigger_hits, 0)::INT AS trigger_matches
FROM listed
