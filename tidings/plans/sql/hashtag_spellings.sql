SELECT lower(hashtag) AS folded, count(*) AS spellings, sum(total)::BIGINT AS "count",
    first(hashtag ORDER BY total DESC, hashtag) AS usual, max(total) AS usual_count
FROM (SELECT hashtag, sum(tag_count)::BIGINT AS total FROM tag_archive GROUP BY hashtag)
GROUP BY folded
