WITH counts AS (
    SELECT count(*) AS total, count(*) FILTER (stripped_char_len > 0) AS non_empty,
        count(*) FILTER (has_strong_reason) AS strong_reason, count(*) FILTER (round(content_risk, 9) >= 0.65) AS content,
        count(*) FILTER (round(author_risk, 9) >= 0.65) AS author,
        count(*) FILTER (round(coordination_risk, 9) >= 0.65) AS coordination,
        count(*) FILTER (list_has_any(codes, (SELECT list(reason_code) FROM lure_groups WHERE trigger_rank IS NOT NULL)))
            AS psychological_trigger
    FROM explained WHERE is_high
)
SELECT evidence, high_posts, high_posts / greatest(total, 1) AS high_post_share
FROM counts UNPIVOT (high_posts FOR evidence IN (non_empty, strong_reason, content, author, coordination, psychological_trigger))
