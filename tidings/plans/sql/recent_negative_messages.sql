SELECT text, created_at, sentiment, compound
FROM scored_archive
WHERE sentiment = 'negative'
ORDER BY created_at DESC NULLS FIRST, row_id DESC
