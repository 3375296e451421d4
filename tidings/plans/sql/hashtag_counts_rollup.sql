SELECT grain, hashtag, date_trunc(grain, minute_start) AS period_start, sum(n)::BIGINT AS "count",
    count(*) AS active_minutes, max(n) AS peak_count,
    first(minute_start ORDER BY n DESC, minute_start) AS peak_minute
FROM (
    SELECT unnest(['hour', 'day']) AS grain, hashtag, "window"::TIMESTAMPTZ AS minute_start, "count" AS n
    FROM ({{archived_counts}})
)
GROUP BY ALL
