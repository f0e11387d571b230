SELECT id AS post_id, trimmed_text, folded_text, normalized_text FROM text_forms__post_texts
