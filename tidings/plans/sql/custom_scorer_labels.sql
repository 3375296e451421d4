WITH words AS (
    SELECT post_id, unnest(regexp_extract_all({{cleaned_text}}, '[^ ]+')) AS tok
    FROM ({{distinct_posts}})
),
shares AS (
    SELECT post_id,
        count(*) FILTER (valence < 0) / count(*) AS neg,
        count(*) FILTER (coalesce(valence, 0) = 0) / count(*) AS neu,
        count(*) FILTER (valence > 0) / count(*) AS pos,
        sum(sign(coalesce(valence, 0))) / count(*) AS compound
    FROM words LEFT JOIN lexicon USING (tok)
    GROUP BY post_id
)
SELECT post_id,
    CASE WHEN compound <= -0.05 THEN 'negative' WHEN compound >= 0.05 THEN 'positive' ELSE 'neutral' END
        AS sentiment,
    {{float_scores}}
FROM ({{distinct_posts}}) LEFT JOIN shares USING (post_id)
