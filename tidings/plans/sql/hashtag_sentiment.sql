SELECT hashtag, {{mood}}
FROM ({{scored_posts}}) JOIN ({{post_hashtags}}) USING (post_id)
GROUP BY hashtag
