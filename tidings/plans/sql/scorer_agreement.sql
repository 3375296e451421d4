WITH rated AS (
    SELECT label AS rating, compound * 100 AS percent
    FROM ({{scored_posts}}) JOIN post_labels USING (post_id)
),
calls AS (
    SELECT threshold_pct::INT AS threshold_pct, rating,
        unnest(['negative', 'neutral', 'positive']) AS label,
        CASE
            WHEN percent >= threshold_pct THEN 'positive'
            WHEN percent <= -threshold_pct THEN 'negative'
            WHEN percent IS NOT NULL THEN 'neutral'
        END AS called
    FROM range(5, 100, 5) AS thresholds(threshold_pct) LEFT JOIN rated ON true
)
SELECT threshold_pct, label,
    count(*) FILTER (rating = label) AS rated,
    count(*) FILTER (called = label) AS predicted,
    count(*) FILTER (rating = label AND called = label) AS agreed,
    agreed / nullif(predicted, 0) AS "precision",
    agreed / nullif(count(*) FILTER (rating = label), 0) AS recall
FROM calls
GROUP BY threshold_pct, label
