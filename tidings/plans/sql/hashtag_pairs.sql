WITH uses AS ({{post_hashtags}}),
totals AS (SELECT hashtag, count(*) AS n FROM uses GROUP BY hashtag)
SELECT a AS hashtag_a, b AS hashtag_b, together, of_a.n AS posts_a, of_b.n AS posts_b,
    together * (SELECT count(DISTINCT post_id) FROM uses) / (of_a.n * of_b.n) AS lift
FROM ({{shared_posts}})
JOIN totals AS of_a ON of_a.hashtag = a
JOIN totals AS of_b ON of_b.hashtag = b
WHERE a < b
