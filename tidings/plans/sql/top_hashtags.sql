SELECT hashtag, sum(tag_count)::BIGINT AS "count"
FROM tag_archive
GROUP BY hashtag
ORDER BY "count" DESC, hashtag
LIMIT 20
