SELECT sentiment, date_trunc('minute', created_at) AS truncated_created_at, count(*) AS n,
    avg(compound) AS mean_compound
FROM ({{scored_lines}})
GROUP BY ALL
