SELECT row_number() OVER (ORDER BY risk_score DESC, source_row)::INT AS place, test_id, source_row, source_column,
    risk_score, risk_band, label, top_reasons, psychological_triggers, left(original_text, 220) AS text_preview
FROM batch_prediction_details QUALIFY place <= 20
