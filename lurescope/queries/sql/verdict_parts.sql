SELECT post_id AS id, unnest([
    ('content', 'weighted', by_content), ('author', 'weighted', by_author), ('coordination', 'weighted', by_coordination),
    ('coordination_floor', 'floor', lifted_1 - lifted_0), ('coordination_content_floor', 'floor', lifted_2 - lifted_1),
    ('author_floor', 'floor', risk_score - lifted_2)
]) AS part
FROM scored
