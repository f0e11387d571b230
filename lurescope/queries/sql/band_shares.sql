SELECT risk_band, count(post_id) AS posts, count(post_id) / (SELECT greatest(count(*), 1) FROM scored) AS post_share
FROM (VALUES ('Low'), ('Review'), ('High')) AS bands(risk_band) LEFT JOIN scored USING (risk_band) GROUP BY risk_band
