SELECT author_id, count(*) AS posts, max(hours_that_day) AS longest_day,
    max(posts_that_hour) AS busiest_hour
FROM (
    SELECT author_id,
        count(DISTINCT hour(created_at)) OVER (PARTITION BY author_id, created_at::DATE) AS hours_that_day,
        count(*) OVER (PARTITION BY author_id, date_trunc('hour', created_at)) AS posts_that_hour
    FROM ({{distinct_posts}})
    WHERE author_id IS NOT NULL AND created_at IS NOT NULL
)
GROUP BY author_id
HAVING longest_day >= 22 OR busiest_hour >= 60
