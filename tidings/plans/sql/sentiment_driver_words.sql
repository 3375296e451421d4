WITH messages AS (FROM ({{distinct_posts}}) WHERE created_at IS NOT NULL),
totals AS (
    SELECT created_at::DATE AS day, word, count(*) AS occurrences, sum(value) AS total
    FROM messages JOIN ({{word_values}}) ON text_key = hash(text)
    GROUP BY ALL
)
SELECT day, CASE WHEN total > 0 THEN 'positive' ELSE 'negative' END AS direction,
    (row_number() OVER (PARTITION BY day, total > 0 ORDER BY abs(total) DESC, word))::INT AS rank,
    word, occurrences, total::DOUBLE AS contribution
FROM totals
WHERE total <> 0
QUALIFY rank <= 20
