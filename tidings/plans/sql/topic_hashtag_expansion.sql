WITH RECURSIVE
uses AS (SELECT DISTINCT post_id, lower(hashtag) AS hashtag FROM ({{post_hashtags}})),
links AS MATERIALIZED ({{shared_posts}}),
reached(hashtag, hops) USING KEY (hashtag) AS (
    SELECT '#christmas', 0
    UNION ALL
    SELECT DISTINCT b, hops + 1
    FROM reached JOIN links ON a = hashtag
    WHERE b NOT IN (SELECT hashtag FROM recurring.reached)
)
SELECT far.hashtag, far.hops, a AS via, together AS shared_posts
FROM links
JOIN reached AS near ON near.hashtag = a
JOIN reached AS far ON far.hashtag = b AND far.hops = near.hops + 1
QUALIFY row_number() OVER (PARTITION BY b ORDER BY together DESC, a) = 1
