WITH marked AS (
    SELECT author_id, created_at, sentiment, len({{hashtags_of_text}}) AS uses,
        created_at > lag(created_at) OVER in_time + INTERVAL 30 MINUTES AS opens
    FROM ({{distinct_posts}}) LEFT JOIN (SELECT post_id, sentiment FROM ({{scored_posts}})) USING (post_id)
    WHERE author_id IS NOT NULL AND created_at IS NOT NULL
    WINDOW in_time AS (PARTITION BY author_id ORDER BY created_at)
)
SELECT author_id, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS posts,
    coalesce(sum(uses), 0)::BIGINT AS hashtags,
    count(*) FILTER (sentiment = 'negative') AS negative,
    count(*) FILTER (sentiment = 'positive') AS positive
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY author_id ORDER BY created_at) AS sitting FROM marked)
GROUP BY author_id, sitting
