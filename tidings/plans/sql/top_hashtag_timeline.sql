FROM ({{archived_counts}})
WHERE hashtag IN (
    SELECT hashtag FROM tag_archive GROUP BY hashtag ORDER BY sum(tag_count) DESC, hashtag LIMIT 5
)
ORDER BY hashtag, "window"
