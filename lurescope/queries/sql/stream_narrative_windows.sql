SELECT time_bucket(INTERVAL 6 HOURS, date_ts) - to_hours(6 * steps_back) AS window_start, narrative_signature,
    count(*) AS posts, count(DISTINCT known_author) AS authors, count(DISTINCT platform_domain) AS platforms,
    min(date_ts) AS first_seen, max(date_ts) AS last_seen
FROM timed_stories CROSS JOIN range(12) AS steps(steps_back)
GROUP BY window_start, narrative_signature HAVING count(*) >= 4 AND authors >= 3
