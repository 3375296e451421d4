WITH messages AS ({{feed_messages}}),
counts AS ({{minute_counts}}),
ranked AS (
    SELECT hashtag, sum("count")::BIGINT AS total, row_number() OVER (ORDER BY total DESC, hashtag) AS rank
    FROM counts
    GROUP BY hashtag
)
SELECT 'snapshot' AS panel, * FROM counts
UNION ALL
SELECT 'timeline', counts.* FROM counts JOIN ranked USING (hashtag) WHERE rank <= 5
UNION ALL
SELECT 'top', hashtag, NULL, total FROM ranked WHERE rank <= 20
