SELECT post_id, generate_subscripts(tags, 1)::INT AS "position", unnest(tags) AS hashtag, created_at
FROM (SELECT *, {{hashtags_of_text}} AS tags FROM posts)
