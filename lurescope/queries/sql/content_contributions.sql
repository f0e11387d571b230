SELECT * FROM contribution_totals__content_parts
