SELECT min(row_id) AS row_id, text, created_at, sentiment, compound, count(*) AS copies
FROM scored_archive
GROUP BY text, created_at, sentiment, neg, neu, pos, compound
