SELECT *, 60 * "count" / nullif(prior_count, 0) AS lift
FROM (
    SELECT *, coalesce(sum("count") OVER hour_before, 0)::BIGINT AS prior_count
    FROM ({{archived_counts}})
    WINDOW hour_before AS (
        PARTITION BY hashtag ORDER BY "window"::TIMESTAMP
        RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    )
)
WHERE "count" >= 10 AND 6 * "count" >= prior_count
