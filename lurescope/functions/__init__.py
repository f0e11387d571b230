"""Row-level Spark expressions for a post's text, keywords, link and date."""
