-- The hashtag table of the enclosing query's "messages".
SELECT hashtag, strftime(created_at, '%Y-%m-%d %H:%M:00') AS "window", count(*) AS "count"
FROM (SELECT unnest({{hashtags_of_text}}) AS hashtag, created_at FROM messages)
WHERE created_at IS NOT NULL
GROUP BY ALL
