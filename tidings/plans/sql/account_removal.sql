WITH stored AS ({{scored_posts}}),
removed AS (
    SELECT author_id, true AS is_removed FROM stored WHERE author_id IS NOT NULL
    GROUP BY author_id ORDER BY count(*) DESC, author_id LIMIT 10
),
marked AS (
    SELECT text, sentiment, date_trunc('minute', created_at) AS minute_start, is_removed
    FROM stored LEFT JOIN removed USING (author_id)
),
counted AS (
    SELECT 'messages' AS source, sentiment AS label, minute_start, is_removed FROM marked
    UNION ALL
    SELECT 'hashtags', unnest(regexp_extract_all(text, '#\w+')), minute_start, is_removed
    FROM marked WHERE minute_start IS NOT NULL
)
SELECT source, label, minute_start, count(*) AS count_before,
    nullif(count(*) - count(is_removed), 0) AS count_after
FROM counted
GROUP BY ALL
