WITH messages AS (SELECT row_id, text, sentiment AS old_sentiment FROM scored_archive)
SELECT row_id, old_sentiment, sentiment, {{float_scores}}, sentiment <> old_sentiment AS changed
FROM ({{scored_messages}})
UNION ALL
SELECT row_id, sentiment, sentiment, neg, neu, pos, compound, false FROM scored_archive WHERE text IS NULL
