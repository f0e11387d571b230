SELECT id AS post_id, array_to_string(content_list, ';') AS content_reasons, len(content_list)::INT AS reason_count
FROM content_codes__post_texts
