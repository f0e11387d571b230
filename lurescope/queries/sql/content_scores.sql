WITH signals AS (
    SELECT *,
        greatest(0, (24 - stripped_char_len) / 24) AS s_short,
        least(1, greatest(0, (stripped_char_len - 700) / 1300)) AS s_long,
        if(word_count < 3, 0, greatest(repetition_ratio, max_token_share - 0.15)) AS s_repetition,
        least(1, 5 * link_signal_density) AS s_link,
        least(1, greatest(0, (uppercase_ratio - 0.35) / 0.45)) AS s_caps,
        least(1, 18 * punctuation_density) AS s_punctuation,
        pow(sentiment_abs, 1.4) AS s_sentiment,
        least(1, scam_signal_count / 4) AS s_scam
    FROM text_shapes__SUBJECT
    JOIN token_counts__SUBJECT USING (id)
    JOIN link_counts__SUBJECT USING (id)
    JOIN lure_counts__SUBJECT USING (id)
    JOIN rule_flags__SUBJECT USING (id)
)
SELECT *,
    0.20 * s_short + 0.10 * s_long + 0.20 * s_repetition + 0.17 * s_link + 0.10 * s_caps + 0.08 * s_punctuation
        + 0.10 * s_sentiment + 0.05 * cta + 0.20 * s_scam AS base_risk,
    greatest(base_risk,
        if(round(s_link, 9) >= 0.70 AND round(s_punctuation, 9) >= 0.50 AND round(cta, 9) >= 0.70, 0.82, 0)) AS after_1,
    greatest(after_1, if(high_lure, 0.72, 0)) AS after_2,
    greatest(after_2, if(political_high, 0.66, 0)) AS after_3,
    greatest(after_3, if(review_lure, 0.50, 0)) AS after_4,
    greatest(after_4, if(empty_text, 0.92, 0)) AS after_5,
    greatest(after_5, if(repeated_char_run, 0.55, 0)) AS after_6,
    least(1, after_6) AS content_risk
FROM signals
