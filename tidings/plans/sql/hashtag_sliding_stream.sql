WITH totals AS (
    SELECT "window"::TIMESTAMPTZ - to_minutes(back) AS window_start, hashtag, sum("count")::BIGINT AS n
    FROM ({{wire_counts}}), range(10) AS steps(back)
    GROUP BY ALL
)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY n DESC, hashtag))::INT AS rank,
    hashtag, n AS "count"
FROM totals
QUALIFY rank <= 5
