WITH headers AS (
    SELECT file_id, all_cells, coalesce(text_column, '') AS wanted, unnest(names) AS written,
        generate_subscripts(names, 1)::INT AS number
    FROM parsed_uploads WHERE status = 'ok'
), keyed AS (
    SELECT headers.*, trim(regexp_replace(FOLDED(written), '[^a-z0-9]+', '_', 'g'), '_') AS name,
        trim(regexp_replace(FOLDED(wanted), '[^a-z0-9]+', '_', 'g'), '_') AS wanted_name
    FROM headers CROSS JOIN folding
), found AS (
    SELECT file_id, all_cells, wanted,
        CASE WHEN all_cells THEN NULL
            WHEN wanted != '' THEN coalesce(min(number) FILTER (written = wanted), min(number) FILTER (name = wanted_name))
            WHEN count(*) = 1 THEN 1 ELSE min(number) FILTER (role = 'text') END AS text_col,
        min(number) FILTER (role = 'id') AS id_col, min(number) FILTER (role = 'language') AS language_col,
        min(number) FILTER (role = 'url') AS url_col, min(number) FILTER (role = 'author') AS author_col,
        min(number) FILTER (role = 'date') AS date_col, min(number) FILTER (role = 'keywords') AS keywords_col
    FROM keyed LEFT JOIN column_roles USING (name) GROUP BY file_id, all_cells, wanted
)
SELECT file_id,
    CASE WHEN text_col IS NOT NULL THEN 'one_column' WHEN all_cells OR wanted = '' THEN 'all_cells'
        ELSE 'missing_column' END AS read_mode,
    * EXCLUDE (file_id, all_cells, wanted)
FROM found
