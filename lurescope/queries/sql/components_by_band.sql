SELECT risk_band, count(*) AS posts, avg(by_content) AS mean_content, avg(by_author) AS mean_author,
    avg(by_coordination) AS mean_coordination, avg(risk_score - lifted_0) AS mean_floors
FROM scored GROUP BY risk_band
