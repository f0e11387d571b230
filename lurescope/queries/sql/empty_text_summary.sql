SELECT platform_domain, language, count(*) AS empty_text_posts FROM cleaned_posts WHERE trimmed_text = '' GROUP BY ALL
