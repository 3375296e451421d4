SELECT hashtag, window_start AS "window", sum(tag_count)::BIGINT AS "count"
FROM tag_archive
GROUP BY ALL
