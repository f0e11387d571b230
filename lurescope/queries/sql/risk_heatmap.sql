WITH kept AS (
    SELECT * FROM risk_map
    WHERE language IN (SELECT language FROM risk_map GROUP BY 1 ORDER BY sum(suspicious_posts) DESC, 1 LIMIT 12)
        AND platform_domain IN (SELECT platform_domain FROM risk_map GROUP BY 1 ORDER BY sum(suspicious_posts) DESC, 1 LIMIT 12)
)
SELECT language, platform_domain, coalesce(suspicious_posts, 0) AS suspicious_posts
FROM (SELECT DISTINCT language FROM kept) CROSS JOIN (SELECT DISTINCT platform_domain FROM kept)
LEFT JOIN kept USING (language, platform_domain)
