WITH peaks AS (
    SELECT narrative_signature, window_start, max(date_ts) AS last_seen, count(*) AS posts,
        count(DISTINCT known_author) AS authors, count(DISTINCT platform_domain) AS platforms
    FROM (SELECT DISTINCT narrative_signature, date_ts AS window_start FROM timed_stories)
    JOIN timed_stories USING (narrative_signature)
    WHERE date_ts BETWEEN window_start AND window_start + INTERVAL 72 HOURS
    GROUP BY narrative_signature, window_start
    QUALIFY row_number() OVER (PARTITION BY narrative_signature ORDER BY count(*) DESC, window_start) = 1
)
SELECT *, narrative_signature NOT IN (SELECT narrative_signature FROM coordinated_clusters) AS newly_found
FROM peaks WHERE peaks.posts >= 4 AND authors >= 3
