WITH items(dimension, item, n) AS (
    SELECT 'band', risk_band, 1 FROM batch_prediction_details
    UNION ALL SELECT 'evidence', evidence_level, 1 FROM batch_prediction_details
    UNION ALL SELECT 'reason', unnest(string_split(top_reasons, ';')), 1 FROM batch_prediction_details
    UNION ALL SELECT 'trigger', unnest(string_split(psychological_triggers, ';')), 1 FROM batch_prediction_details
    UNION ALL SELECT 'score_bin', least(29, round(risk_score * 1e4)::INT * 30 // 10000)::VARCHAR, 1 FROM batch_prediction_details
    UNION ALL SELECT 'band', unnest(['Low', 'Review', 'High']), 0
    UNION ALL SELECT 'trigger', group_name, 0 FROM lure_groups WHERE trigger_rank IS NOT NULL
    UNION ALL SELECT 'score_bin', unnest(range(30))::VARCHAR, 0
)
SELECT dimension, item, sum(n)::BIGINT AS texts,
    texts / (SELECT greatest(count(*), 1) FROM batch_prediction_details) AS text_share
FROM items WHERE item != '' GROUP BY dimension, item
QUALIFY dimension != 'reason' OR row_number() OVER (PARTITION BY dimension ORDER BY texts DESC, item) <= 12
