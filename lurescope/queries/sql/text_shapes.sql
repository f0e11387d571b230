SELECT id, length(raw)::INT AS char_len, length(trimmed_text)::INT AS stripped_char_len,
    trimmed_text = '' AS empty_text, stripped_char_len BETWEEN 1 AND 3 AS short_text,
    len(regexp_extract_all(raw, '[!?]'))::INT AS punctuation_count,
    punctuation_count / greatest(char_len, 1) AS punctuation_density,
    len(regexp_extract_all(raw, '[A-Z]')) / greatest(len(regexp_extract_all(raw, '[A-Za-z]')), 1) AS uppercase_ratio,
    len(regexp_extract_all(raw, '[0-9]')) / greatest(char_len, 1) AS digit_ratio,
    len([code FOR code IN range(48, 58) || range(65, 91) || range(97, 123)
        IF contains(raw, repeat(chr(code::INT), 5))]) > 0 AS repeated_char_run,
    if(sentiment IS NULL OR isnan(sentiment), 0, least(abs(sentiment), 1))::DOUBLE AS sentiment_abs
FROM text_forms__SUBJECT
