SELECT DISTINCT message_id AS id, *, 0e0 AS sentiment FROM origins__live_posts
