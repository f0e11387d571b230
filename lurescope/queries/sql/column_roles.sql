SELECT role, unnest(string_split(names, ' ')) AS name FROM (VALUES
    ('text', 'original_text originaltext text content message body post tweet caption comment'),
    ('id', 'test_id id row_id case_id sample_id'),
    ('language', 'language lang dil'),
    ('url', 'url link domain platform platform_domain'),
    ('author', 'author_hash author user user_id account account_id'),
    ('date', 'date created_at timestamp time datetime'),
    ('keywords', 'english_keywords keywords english_keyword keyword')
) AS roles(role, names)
