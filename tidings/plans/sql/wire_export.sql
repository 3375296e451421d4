SELECT text, created_at FROM posts
