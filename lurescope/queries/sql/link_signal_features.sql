SELECT id AS post_id, * EXCLUDE (id) FROM link_counts__post_texts
