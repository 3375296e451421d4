SELECT DISTINCT post_id, author_id, unnest({{hashtags_of_text}}) AS hashtag FROM posts
