SELECT post_id, author_hash, date_ts, row_number() OVER timeline AS post_no,
    (epoch_us(date_ts) - epoch_us(lag(date_ts) OVER timeline)) / 1e6 AS gap_seconds,
    coalesce(gap_seconds <= 300, false) AS is_burst
FROM cleaned_posts WHERE author_hash != ''
WINDOW timeline AS (PARTITION BY author_hash ORDER BY date_ts NULLS LAST, post_id)
