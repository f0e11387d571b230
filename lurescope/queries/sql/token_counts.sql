WITH frequencies AS (
    SELECT id, count(*) AS n,
        trim(token, '#@$') IN (SELECT term FROM lexicon_terms WHERE list_name = 'call_to_action') AS urges
    FROM (SELECT id, unnest(tokens) AS token FROM text_forms__SUBJECT) GROUP BY id, token
)
SELECT id, coalesce(sum(n), 0)::INT AS word_count, count(n)::INT AS unique_word_count,
    coalesce(1 - count(n) / sum(n), 0) AS repetition_ratio, coalesce(max(n) / sum(n), 0) AS max_token_share,
    coalesce(sum(n) FILTER (urges), 0)::INT AS call_to_action_count
FROM SUBJECT LEFT JOIN frequencies USING (id) GROUP BY id
