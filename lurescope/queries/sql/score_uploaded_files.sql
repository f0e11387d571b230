SELECT file_id, source_row, column_no,
    if(count(test_id) OVER (PARTITION BY file_id) = 0, source_row::VARCHAR, test_id) AS test_id,
    text, published_risk AS label, risk_band, evidence_level
FROM message_verdicts__upload_messages
