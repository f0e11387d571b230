WITH trimmed AS (
    SELECT id, coalesce(text, '') AS raw, TRIMMED(text) AS trimmed_text, english_keywords, sentiment,
        '(?i)https?://|www\.|[a-z0-9.-]+\.(com|net|org|io|ai|co|edu|gov|me|ly|ee|xyz|site|online|top|link|app|dev'
            || '|finance|biz|info|shop|live|click|ru|uk|tr|de|fr|es|it|br|in|jp|cn|kr|au|ca)' AS link
    FROM SUBJECT
), folded AS (
    SELECT trimmed.*, FOLDED(trimmed_text) AS folded_text, FOLDED(english_keywords) AS folded_keywords
    FROM trimmed CROSS JOIN folding
)
SELECT *,
    trim(regexp_replace(regexp_replace(regexp_replace(folded_text, link, ' ', 'g'), '[@#]\w+', ' ', 'g'),
        '[^\w'']+', ' ', 'g')) AS normalized_text,
    regexp_extract_all(lower(folded_text), '[\w$#@'']+') AS tokens
FROM folded
