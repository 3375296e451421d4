-- Sentiments and hashtags, by the minute, of the enclosing query's "messages".
SELECT minute_start, negative, neutral, positive, count(hashtag) AS hashtags,
    coalesce(sum("count"), 0)::BIGINT AS occurrences
FROM (
    SELECT date_trunc('minute', created_at) AS minute_start, {{sentiment_split}}
    FROM ({{scored_messages}})
    GROUP BY ALL
)
LEFT JOIN ({{minute_counts}}) ON "window"::TIMESTAMPTZ = minute_start
GROUP BY ALL
