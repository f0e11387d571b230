SELECT id, len(regexp_extract_all(regexp_replace(raw, '[^[:ascii:]]', ' ', 'g'), link))::INT AS url_count,
    len(regexp_extract_all(raw, '#[\pL\pN_]'))::INT AS hashtag_count,
    len(regexp_extract_all(raw, '@[\pL\pN_]'))::INT AS mention_count,
    (2 * url_count + hashtag_count + mention_count) / greatest(len(tokens), 1) AS link_signal_density,
    link_signal_density > 0 AND normalized_text = '' AS url_only_or_link_only
FROM text_forms__SUBJECT
