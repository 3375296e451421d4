WITH messages AS ({{feed_messages}}),
scored AS ({{scored_messages}})
SELECT 'shares' AS panel, sentiment, NULL::TIMESTAMPTZ AS truncated_created_at, n,
    (((100000 * n // sum(n) OVER ()) + 5) // 10 / 100)::FLOAT AS percentage
FROM (SELECT sentiment, count(*) AS n FROM scored GROUP BY sentiment)
UNION ALL
SELECT 'timeline', sentiment, date_trunc('minute', created_at), count(*), NULL FROM scored GROUP BY ALL
