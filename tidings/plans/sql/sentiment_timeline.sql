SELECT sentiment, count(*) AS n, date_trunc('minute', created_at) AS truncated_created_at
FROM scored_archive
GROUP BY ALL
ORDER BY truncated_created_at NULLS LAST, sentiment
