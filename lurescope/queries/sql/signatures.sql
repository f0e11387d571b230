WITH lists AS (
    SELECT id, 'tx' AS kind, 10 AS size, string_split(normalized_text, ' ') AS terms FROM text_forms__SUBJECT
    UNION ALL
    SELECT id, 'kw', 8,
        [trim(regexp_replace(part, '[^\w$#@'']+', ' ', 'g')) FOR part IN regexp_split_to_array(folded_keywords, '[,;|/\n\t]')]
    FROM text_forms__SUBJECT
), leaders AS (
    SELECT id, kind, term
    FROM (SELECT id, kind, size, unnest(terms) AS term, generate_subscripts(terms, 1) AS seen FROM lists)
    WHERE length(term) >= 3 AND term NOT IN (SELECT term FROM lexicon_terms WHERE list_name = 'stopword')
    GROUP BY id, kind, size, term
    QUALIFY row_number() OVER (PARTITION BY id, kind ORDER BY count(*) DESC, min(seen)) <= size
), joined AS (
    SELECT id, kind, string_agg(term, '|' ORDER BY term) AS signature, count(*) AS terms,
        bool_and(lower(term) IN (SELECT term FROM lexicon_terms WHERE list_name = 'weak')) AS weak
    FROM leaders GROUP BY id, kind
)
SELECT s.id, coalesce(k.signature, '') AS keyword_signature, coalesce(t.signature, '') AS text_signature,
    coalesce('kw:' || k.signature, 'tx:' || t.signature, '') AS narrative_signature,
    coalesce(k.terms, t.terms, 0)::INT AS signature_term_count, coalesce(k.weak, t.weak, true) AS is_weak
FROM SUBJECT s
LEFT JOIN joined k ON k.id = s.id AND k.kind = 'kw'
LEFT JOIN joined t ON t.id = s.id AND t.kind = 'tx'
