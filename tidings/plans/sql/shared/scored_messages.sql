-- The rows of the enclosing query's "messages" that have a text, with their scores.
WITH sums AS (
    SELECT text_key, count(*) AS tokens, count(valence) AS known_tokens,
        sum(value)::DOUBLE AS s,
        coalesce(sum(value + 1) FILTER (value > 0), 0)::DOUBLE AS p,
        coalesce(sum(1 - value) FILTER (value < 0), 0)::DOUBLE AS n,
        count(*) FILTER (value = 0) AS z
    FROM ({{word_values}})
    GROUP BY text_key
),
scores AS (
    SELECT messages.*, coalesce(tokens, 0) AS tokens, coalesce(known_tokens, 0) AS known_tokens,
        round(coalesce(n / (p + n + z), 0)::DECIMAL(12, 9), 3) AS neg,
        round(coalesce(z / (p + n + z), 0)::DECIMAL(12, 9), 3) AS neu,
        round(coalesce(p / (p + n + z), 0)::DECIMAL(12, 9), 3) AS pos,
        round(coalesce(s / sqrt(s * s + 15), 0)::DECIMAL(12, 9), 4) AS compound
    FROM messages LEFT JOIN sums ON text_key = hash(text)
    WHERE text IS NOT NULL
)
SELECT *,
    CASE WHEN compound <= -0.05 THEN 'negative' WHEN compound >= 0.05 THEN 'positive' ELSE 'neutral' END
        AS sentiment
FROM scores
