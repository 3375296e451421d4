SELECT reaction.post_id AS reaction_id, reaction.ref_type, post.post_id, post.author_id,
    (epoch_us(reaction.created_at) - epoch_us(post.created_at)) / 1e6 AS delay_seconds
FROM ({{distinct_posts}}) AS reaction JOIN ({{distinct_posts}}) AS post ON post.post_id = reaction.ref_post_id
WHERE reaction.ref_type IN ('retweeted', 'replied_to', 'quoted')
    AND reaction.post_id <> post.post_id
    AND delay_seconds BETWEEN 0 AND 1800
