SELECT text, created_at, sentiment, compound,
    row_number() OVER (PARTITION BY sentiment ORDER BY created_at DESC NULLS FIRST, row_id DESC) AS "position"
FROM scored_archive
