WITH votes AS (
    SELECT sentiment AS chosen, 1 / count(*) OVER (PARTITION BY author_id) AS weight
    FROM ({{scored_posts}})
    WHERE author_id IS NOT NULL
)
SELECT sentiment, count(*) FILTER (chosen = sentiment) AS posts,
    100 * avg((chosen = sentiment)::INT) AS post_percentage,
    100 * sum(weight * (chosen = sentiment)::INT) / sum(weight) AS author_percentage
FROM (SELECT *, unnest(['negative', 'neutral', 'positive']) AS sentiment FROM votes)
GROUP BY sentiment
