SELECT count(*) AS row_count,
    (SELECT string_agg(column_name, ';') FROM (DESCRIBE posts)) AS column_names,
    (SELECT string_agg(replace(lower(column_type), 'varchar', 'string'), ';') FROM (DESCRIBE posts)) AS column_types,
    min(date_ts) AS min_date, max(date_ts) AS max_date, count(*) - count(date_ts) AS undated_rows
FROM cleaned_posts
