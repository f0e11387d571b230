-- Adds platform_domain and date_ts to a table with url and date.
WITH trimmed AS (SELECT *, lower(TRIMMED(url)) AS address, TRIMMED(date) AS written FROM SUBJECT)
SELECT * EXCLUDE (address, written),
    coalesce(nullif(trim(replace(regexp_replace(regexp_replace(address, '^[a-z][a-z0-9+.-]*://', ''),
        '(?s)[/?#].*', ''), 'www.', ''), '.'), ''), 'unknown') AS platform_domain,
    CASE WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?') THEN
        try_cast(regexp_replace(written, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
            - to_minutes(if(regexp_matches(written, '[+-]\d\d:\d\d$'),
                if(written[-6] = '-', -1, 1) * (60 * try_cast(written[-5:-4] AS INT) + try_cast(written[-2:] AS INT)), 0))
    END AS date_ts
FROM trimmed
