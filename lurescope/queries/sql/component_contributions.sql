SELECT * FROM contribution_totals__verdict_parts
