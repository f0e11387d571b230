SELECT avg(suspicious_share) AS suspicious_mean, stddev_pop(suspicious_share) AS suspicious_deviation,
    avg(high_posts / h.posts) AS high_mean, stddev_pop(high_posts / h.posts) AS high_deviation
FROM hourly_risk h
