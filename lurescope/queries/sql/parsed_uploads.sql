WITH contents AS (
    SELECT *, regexp_replace(coalesce(csv_text, ''), '^\x{FEFF}', '') AS content, [',', ';', chr(9), '|'] AS marks
    FROM upload_files
), counted AS (
    SELECT *, [len(string_split(regexp_extract(content, '^[^\r\n]*'), mark)) FOR mark IN marks] AS counts FROM contents
), shaped AS (
    SELECT *, if(sep = 'auto', marks[list_position(counts, list_max(counts))], sep) AS separator,
        '(?:"(?:[^"]|"")*"|[^"\r\n' || separator || '][^\r\n' || separator || ']*|)' AS field,
        field || '(?:[' || separator || ']' || field || ')*' AS record
    FROM counted
), split AS (
    SELECT *, regexp_full_match(content || chr(10), '(?:' || record || '[\r\n])*') AS well_quoted,
        [[if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
            FOR cell IN regexp_extract_all(line || separator, '(' || field || ')[' || separator || ']', 1)]
            FOR line IN regexp_extract_all(content || chr(10), '(' || record || ')[\r\n]', 1)] AS lines
    FROM shaped
), filled AS (
    SELECT *, [line FOR line IN lines IF len(line) > 1 OR TRIMMED(line[1]) != ''] AS records FROM split
), judged AS (
    SELECT filled.*,
        CASE WHEN NOT well_quoted THEN 'bad_quoting' WHEN len(records) = 0 THEN 'empty'
            WHEN list_max([len(line) FOR line IN records]) > len(records[1]) THEN 'too_many_fields' ELSE 'ok' END AS status,
        NOT (no_header OR len(records) > 1 AND len(records[1]) = 1
            AND (length(records[1][1]) >= 24 OR len(regexp_extract_all(records[1][1], '[^\pZ\t-\r\x1c-\x1f\x85]+')) >= 4)
            AND trim(regexp_replace(FOLDED(records[1][1]), '[^a-z0-9]+', '_', 'g'), '_')
                NOT IN (SELECT name FROM column_roles WHERE role = 'text')) AS has_header
    FROM filled CROSS JOIN folding
)
SELECT file_id, separator, status, has_header, all_cells, text_column, default_meta,
    if(has_header, records[1], [number::VARCHAR FOR number IN range(len(records[1]))]) AS names,
    if(has_header, records[2:], records) AS data
FROM judged
