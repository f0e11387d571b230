WITH counts AS (
    SELECT [count(*), count(*) FILTER (is_suspicious), count(*) FILTER (is_high), count(*) FILTER (is_high AND has_strong_reason),
        count(*) FILTER (is_high AND has_strong_reason AND stripped_char_len > 0)] AS stages
    FROM explained
)
SELECT stage_no, stage, stages[stage_no] AS posts, stages[stage_no] / greatest(stages[1], 1) AS post_share
FROM counts
CROSS JOIN (VALUES (1, 'all'), (2, 'suspicious'), (3, 'high'), (4, 'high_strong'), (5, 'high_strong_nonempty')) AS s(stage_no, stage)
