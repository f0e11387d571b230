SELECT post_id, coalesce(array_to_string(author_list, ';'), '') AS author_reasons,
    coalesce(array_to_string(cluster_list, ';'), '') AS coordination_reasons, reason_codes, has_strong_reason
FROM explained
