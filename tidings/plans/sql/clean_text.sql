SELECT post_id, {{cleaned_text}} AS cleaned_text FROM posts
