WITH listed AS (
    SELECT s.*, (content_list || author_list || cluster_list
        || if(settled < 0.35 AND NOT list_contains(content_list, 'LOW_CONTENT_RISK'), ['LOW_OVERALL_RISK'], []))[:8] AS codes
    FROM scored s JOIN content_codes__post_texts ON id = post_id
)
SELECT *, array_to_string(codes, ';') AS reason_codes,
    coalesce(list_has_any(codes, (SELECT list(reason_code) FROM lure_groups WHERE is_strong)), false) AS has_strong_reason
FROM listed
