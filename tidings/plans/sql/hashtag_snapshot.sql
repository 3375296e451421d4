FROM ({{archived_counts}}) ORDER BY hashtag, "window"
