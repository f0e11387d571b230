SELECT p.*, stripped_char_len, content_risk, coalesce(author_risk, 0) AS author_risk,
    coalesce(coordination_risk, 0) AS coordination_risk, coalesce(post_count >= 3, false) AS uses_author,
    coalesce(author_list, []) AS author_list, coalesce(cluster_list, []) AS cluster_list
FROM story_posts p
JOIN content_scores__post_texts ON id = post_id
LEFT JOIN author_evidence USING (author_hash)
LEFT JOIN cluster_evidence USING (narrative_signature)
