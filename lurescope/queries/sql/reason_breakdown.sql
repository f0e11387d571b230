SELECT row_number() OVER (ORDER BY count(*) DESC, reason_code)::INT AS place, reason_code, count(*) AS high_posts
FROM (SELECT unnest(codes) AS reason_code FROM explained WHERE is_high)
WHERE reason_code NOT IN ('LOW_CONTENT_RISK', 'LOW_OVERALL_RISK') GROUP BY reason_code QUALIFY place <= 14
