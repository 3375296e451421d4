SELECT hashtag, sum(n)::BIGINT AS posts, count(*) AS authors,
    first(author_id ORDER BY n DESC, author_id) AS top_author_id, max(n) / sum(n) AS top_share
FROM (SELECT hashtag, author_id, count(*) AS n FROM ({{post_hashtags}}) GROUP BY ALL)
WHERE author_id IS NOT NULL
GROUP BY hashtag
HAVING sum(n) >= 5
