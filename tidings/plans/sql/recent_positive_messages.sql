SELECT text, created_at, sentiment, compound
FROM scored_archive
WHERE sentiment = 'positive'
ORDER BY created_at DESC NULLS FIRST, row_id DESC
