SELECT * FROM posts_and_messages WHERE known_since < TIMESTAMP '2025-03-18'
