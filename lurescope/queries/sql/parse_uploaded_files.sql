SELECT file_id, source_row, column_no::INT AS column_no, names[column_no] AS column_name, coalesce(cells[column_no], '') AS cell
FROM (
    SELECT *, generate_subscripts(names, 1) AS column_no FROM (
        SELECT file_id, names, generate_subscripts(data, 1) AS source_row, unnest(data) AS cells
        FROM parsed_uploads WHERE status = 'ok'
    )
)
