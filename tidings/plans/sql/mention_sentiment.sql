WITH mentions AS (
    SELECT post_id, sentiment, compound, unnest(regexp_extract_all(text, '@[A-Za-z0-9_]+')) AS spelled
    FROM ({{scored_posts}})
    WHERE ref_type IS DISTINCT FROM 'retweeted'
)
SELECT handle, {{mood}}
FROM (SELECT DISTINCT post_id, sentiment, compound, lower(spelled) AS handle FROM mentions)
GROUP BY handle
