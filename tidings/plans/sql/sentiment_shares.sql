SELECT sentiment, n, (((100000 * n // sum(n) OVER ()) + 5) // 10 / 100)::FLOAT AS percentage
FROM (SELECT sentiment, count(*) AS n FROM scored_archive GROUP BY sentiment)
