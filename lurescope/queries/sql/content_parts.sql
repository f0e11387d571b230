SELECT id, unnest([
    ('short', 'weighted', 0.20 * s_short), ('long', 'weighted', 0.10 * s_long),
    ('repetition', 'weighted', 0.20 * s_repetition), ('link', 'weighted', 0.17 * s_link),
    ('caps', 'weighted', 0.10 * s_caps), ('punctuation', 'weighted', 0.08 * s_punctuation),
    ('sentiment', 'weighted', 0.10 * s_sentiment), ('cta', 'weighted', 0.05 * cta), ('scam', 'weighted', 0.20 * s_scam),
    ('stacked_spam', 'floor', after_1 - base_risk), ('high_lure', 'floor', after_2 - after_1),
    ('political_high', 'floor', after_3 - after_2), ('review_lure', 'floor', after_4 - after_3),
    ('empty_text', 'floor', after_5 - after_4), ('repeated_char_run', 'floor', after_6 - after_5)
]) AS part
FROM content_scores__post_texts
