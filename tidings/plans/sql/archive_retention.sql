SELECT created_at::DATE AS day, sentiment,
    count(*) FILTER (created_at IS NULL OR created_at >= '2022-12-23') AS kept,
    count(*) FILTER (created_at < '2022-12-23') AS expired
FROM scored_archive
GROUP BY ALL
