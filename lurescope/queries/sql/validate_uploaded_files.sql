SELECT file_id, separator, status, if(status = 'ok', len(names), NULL)::INT AS column_count,
    if(status = 'ok', has_header, NULL) AS has_header, if(status = 'ok', len(data), NULL) AS rows_read
FROM parsed_uploads
