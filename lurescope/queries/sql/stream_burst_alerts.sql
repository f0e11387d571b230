WITH timed AS (
    SELECT *, date_trunc('hour', date_ts) AS hour_start, epoch_us(received_at) - epoch_us(hour_start) > 3 * 3600e6 AS is_late
    FROM message_verdicts__feed_messages WHERE date_ts IS NOT NULL
), hours AS (
    SELECT hour_start, count(*) FILTER (NOT is_late) AS posts, count(*) FILTER (is_late) AS late_posts,
        avg(is_suspicious::INT) FILTER (NOT is_late) AS suspicious_share, avg(is_high::INT) FILTER (NOT is_late) AS high_share
    FROM timed GROUP BY hour_start
)
SELECT h.*,
    greatest(if(suspicious_deviation > 1e-12, (suspicious_share - suspicious_mean) / suspicious_deviation, 0),
        if(high_deviation > 1e-12, (high_share - high_mean) / high_deviation, 0)) AS burst_score,
    round(burst_score, 9) >= 2 AND h.posts >= 100 AS is_alert
FROM hours h CROSS JOIN usual_hour WHERE h.posts > 0
