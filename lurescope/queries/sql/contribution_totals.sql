SELECT feature, contribution_type, count(*) FILTER (amount > 1e-9) AS active_rows, active_rows / count(*) AS active_share,
    avg(amount) AS mean_all, coalesce(avg(amount) FILTER (is_suspicious), 0) AS mean_suspicious,
    coalesce(avg(amount) FILTER (is_high), 0) AS mean_high, sum(amount) AS total_contribution
FROM (SELECT id, part[1] AS feature, part[2] AS contribution_type, part[3] AS amount FROM SUBJECT)
JOIN scored ON post_id = id GROUP BY feature, contribution_type
