WITH labels AS (SELECT post_id, sentiment FROM ({{scored_posts}}))
SELECT ref_post_id AS post_id, own.sentiment,
    count(*) FILTER (ref_type = 'retweeted') AS reposts,
    count(*) FILTER (ref_type = 'replied_to') AS replies,
    count(*) FILTER (ref_type = 'quoted') AS quotes,
    count(*) FILTER (ref_type <> 'retweeted' AND response.sentiment = 'negative') AS negative_responses,
    count(*) FILTER (ref_type <> 'retweeted' AND response.sentiment = 'positive') AS positive_responses
FROM ({{distinct_posts}}) AS reaction
LEFT JOIN labels AS response ON response.post_id = reaction.post_id
LEFT JOIN labels AS own ON own.post_id = ref_post_id
WHERE ref_post_id IS NOT NULL AND ref_type IN ('retweeted', 'replied_to', 'quoted')
GROUP BY ALL
