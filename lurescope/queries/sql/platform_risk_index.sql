WITH overall AS (
    SELECT count(*) AS all_posts, avg(is_suspicious::INT) AS usual_rate, avg(is_high::INT) AS usual_high_rate FROM scored
)
SELECT platform_domain, count(*) AS posts, count(*) FILTER (is_high) AS high_posts, count(*) FILTER (is_review) AS review_posts,
    avg(risk_score) AS avg_risk, max(risk_score) AS max_risk,
    avg(is_suspicious::INT) AS review_high_rate, avg(is_high::INT) AS high_rate,
    if(usual_rate = 0, 0, review_high_rate / usual_rate) AS risk_index,
    if(usual_high_rate = 0, 0, high_rate / usual_high_rate) AS high_risk_index,
    count(*) >= greatest(50, all_posts // 2000) AS sufficient_sample
FROM scored CROSS JOIN overall GROUP BY platform_domain, all_posts, usual_rate, usual_high_rate
