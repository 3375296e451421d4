WITH RECURSIVE stages(step, earlier, later) AS (
    SELECT 0, text, {{lowered_text}} FROM ({{distinct_posts}}) WHERE text IS NOT NULL
    UNION ALL
    SELECT step + 1, later, regexp_replace(later, ({{cleaning_patterns}})[step + 1], ' ', 'g')
    FROM stages
    WHERE step < 7
)
SELECT step::INT AS step, count(*) FILTER (earlier <> later) AS posts_changed,
    coalesce(sum(length(later)), 0)::BIGINT AS chars_after,
    count(*) FILTER (replace(later, ' ', '') = '') AS blank_after
FROM range(8) AS steps(step) LEFT JOIN stages USING (step)
GROUP BY ALL
