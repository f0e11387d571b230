SELECT id AS post_id, base_risk, content_risk FROM content_scores__post_texts
