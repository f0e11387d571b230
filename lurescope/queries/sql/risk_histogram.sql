SELECT bin_no::INT AS bin_no, bin_no / 40 AS bin_low, (bin_no + 1) / 40 AS bin_high, count(post_id) AS posts
FROM range(40) AS bins(bin_no) LEFT JOIN scored ON bin_no = least(39, floor(risk_score::DECIMAL(12, 9) * 40))
GROUP BY bin_no
