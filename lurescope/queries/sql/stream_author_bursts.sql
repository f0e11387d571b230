SELECT author_hash, min(date_ts) AS session_start, max(date_ts) AS session_end, count(*) AS posts, count(*) - 1 AS burst_pairs
FROM (
    SELECT *, count(*) FILTER (NOT is_burst) OVER (PARTITION BY author_hash ORDER BY post_no) AS session_no
    FROM author_post_gaps
)
GROUP BY author_hash, session_no HAVING count(*) >= 2
