-- DuckDB compiles a pattern from a column anew for every row, so each pattern is run once over all
-- texts in a row. The texts are ASCII, and each follows a marker that is not.
WITH numbered AS (
    SELECT id, folded_text, row_number() OVER (ORDER BY id)::VARCHAR AS number FROM text_forms__SUBJECT
), corpus AS (
    SELECT string_agg('«' || translate(number, '0123456789', '⁰¹²³⁴⁵⁶⁷⁸⁹') || '»' || folded_text, chr(10)) AS texts FROM numbered
), hits AS (
    SELECT pattern_id, group_name,
        unnest(regexp_extract_all(texts, '(?i)«([^»]+)»[[:ascii:]]*?(?:' || pattern_regex || ')', 1)) AS marker
    FROM lure_patterns CROSS JOIN corpus
)
SELECT id, pattern_id, group_name FROM hits JOIN numbered ON number = translate(marker, '⁰¹²³⁴⁵⁶⁷⁸⁹', '0123456789')
