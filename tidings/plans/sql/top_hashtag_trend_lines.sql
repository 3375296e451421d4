WITH latest AS (SELECT max(window_start)::TIMESTAMP AS last_minute FROM tag_archive),
aged AS (
    SELECT hashtag, "count", date_diff('minute', "window"::TIMESTAMP, last_minute) AS age
    FROM ({{archived_counts}}), latest
),
leaders AS (
    SELECT hashtag FROM aged WHERE age < 1440 GROUP BY hashtag ORDER BY sum("count") DESC, hashtag LIMIT 5
),
series AS (
    SELECT hashtag, age, coalesce("count", 0) AS n
    FROM (SELECT hashtag, unnest(range(1440 + 14)) AS age FROM leaders) LEFT JOIN aged USING (hashtag, age)
)
SELECT hashtag, strftime(last_minute - to_minutes(age), '%Y-%m-%d %H:%M:%S') AS "window", n AS "count",
    sum(n) OVER (in_time ROWS 14 PRECEDING) / 15 AS moving_mean,
    (sum(n) FILTER (age < 1440) OVER in_time)::BIGINT AS running_total
FROM series, latest
WINDOW in_time AS (PARTITION BY hashtag ORDER BY age DESC)
QUALIFY age < 1440
