WITH hourly AS (
    SELECT date_trunc('hour', window_start::TIMESTAMPTZ) AS hour_start, hashtag, sum(tag_count)::BIGINT AS n
    FROM tag_archive
    GROUP BY ALL
),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY hour_start ORDER BY n DESC, hashtag))::INT AS rank FROM hourly
)
SELECT later.hour_start, later.rank, later.hashtag, later.n AS "count",
    earlier.rank AS previous_rank, coalesce(earlier.n, 0) AS previous_count
FROM ranked AS later
LEFT JOIN ranked AS earlier
    ON earlier.hashtag = later.hashtag AND earlier.hour_start = later.hour_start - INTERVAL 1 HOUR
WHERE later.rank <= 20
