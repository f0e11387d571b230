SELECT count(*) AS texts_scored, count(*) FILTER (risk_band = 'Low') AS low_count,
    count(*) FILTER (risk_band = 'Review') AS review_count, count(*) FILTER (risk_band = 'High') AS high_count,
    review_count + high_count AS review_high_count,
    low_count / greatest(texts_scored, 1) AS low_share, review_count / greatest(texts_scored, 1) AS review_share,
    high_count / greatest(texts_scored, 1) AS high_share, review_high_count / greatest(texts_scored, 1) AS review_high_share,
    coalesce(avg(risk_score), 0) AS risk_score_mean, coalesce(median(risk_score), 0) AS risk_score_median,
    coalesce(quantile_cont(risk_score, 0.9), 0) AS risk_score_p90, coalesce(max(risk_score), 0) AS risk_score_max,
    coalesce(avg(content_risk), 0) AS content_risk_mean
FROM batch_prediction_details
