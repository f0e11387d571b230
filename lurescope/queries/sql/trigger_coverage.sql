SELECT group_name, trigger_rank, count(DISTINCT post_id) FILTER (is_suspicious) AS suspicious_posts
FROM lure_groups LEFT JOIN pattern_hits__post_texts USING (group_name) LEFT JOIN scored ON post_id = id
WHERE trigger_rank IS NOT NULL GROUP BY ALL
