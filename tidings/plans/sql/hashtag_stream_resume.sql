SELECT hashtag, strftime(created_at, '%Y-%m-%d %H:%M:00') AS "window",
    count(*) FILTER (received_at < '2022-12-25 00:02:00') AS count_at_stop, count(*) AS "count"
FROM (SELECT *, unnest({{hashtags_of_text}}) AS hashtag FROM ({{wire_messages}}))
WHERE created_at IS NOT NULL
GROUP BY ALL
