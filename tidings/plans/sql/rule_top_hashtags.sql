WITH uses AS (
    SELECT tag, unnest({{hashtags_of_text}}) AS hashtag
    FROM ({{distinct_posts}}) JOIN ({{post_tags}}) USING (post_id)
)
SELECT tag, (row_number() OVER (PARTITION BY tag ORDER BY n DESC, hashtag))::INT AS rank, hashtag,
    n AS "count", n / sum(n) OVER (PARTITION BY tag) AS share
FROM (SELECT tag, hashtag, count(*) AS n FROM uses GROUP BY ALL)
QUALIFY rank <= 20
