WITH RECURSIVE
uses AS ({{post_hashtags}}),
totals AS (SELECT hashtag, count(*) AS n FROM uses GROUP BY hashtag),
links AS MATERIALIZED (
    SELECT a, b
    FROM ({{shared_posts}})
    JOIN totals AS of_a ON of_a.hashtag = a
    JOIN totals AS of_b ON of_b.hashtag = b
    WHERE 20 * together >= of_a.n + of_b.n - together
),
reachable(hashtag, member) AS (
    SELECT hashtag, hashtag FROM totals
    UNION
    SELECT hashtag, b FROM reachable JOIN links ON a = member
)
SELECT hashtag, min(member) AS cluster, count(*) AS cluster_size FROM reachable GROUP BY hashtag
