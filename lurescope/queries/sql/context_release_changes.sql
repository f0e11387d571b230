SELECT context_table, context_key,
    CASE WHEN b.posts IS NULL THEN 'added' WHEN a.posts IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    b.posts AS previous_posts, b.score AS previous_score, b.reasons AS previous_reasons, a.posts, a.score, a.reasons
FROM context_entries_under_unmerged b FULL JOIN context_entries a USING (context_table, context_key)
WHERE a.posts IS DISTINCT FROM b.posts OR abs(a.score - b.score) > 1e-9 OR a.reasons != b.reasons
