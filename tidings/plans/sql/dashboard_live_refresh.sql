WITH seen AS (
    SELECT refresh, text, sentiment, date_trunc('minute', created_at) AS minute_start
    FROM ({{scored_lines}})
    JOIN (VALUES (1, '2022-12-23'), (2, '2022-12-24'), (3, '2022-12-25'), (4, 'infinity')) AS cuts(refresh, cut)
        ON received_at < cut::TIMESTAMPTZ
),
uses AS (
    SELECT refresh, unnest(regexp_extract_all(text, '#\w+')) AS hashtag, minute_start
    FROM seen WHERE minute_start IS NOT NULL
),
ranked AS (
    SELECT refresh, hashtag, count(*) AS total,
        row_number() OVER (PARTITION BY refresh ORDER BY total DESC, hashtag) AS rank
    FROM uses
    GROUP BY refresh, hashtag
)
SELECT refresh, 'sentiment_shares' AS panel, sentiment AS label, NULL::TIMESTAMPTZ AS minute_start, n,
    (((100000 * n // sum(n) OVER (PARTITION BY refresh)) + 5) // 10 / 100)::FLOAT AS percentage
FROM (SELECT refresh, sentiment, count(*) AS n FROM seen GROUP BY ALL)
UNION ALL
SELECT refresh, 'sentiment_timeline', sentiment, minute_start, count(*), NULL FROM seen GROUP BY ALL
UNION ALL
SELECT refresh, 'top_hashtags', hashtag, NULL, total, NULL FROM ranked WHERE rank <= 20
UNION ALL
SELECT refresh, 'top_hashtag_timeline', hashtag, minute_start, count(*), NULL
FROM uses JOIN ranked USING (refresh, hashtag) WHERE rank <= 5 GROUP BY ALL
