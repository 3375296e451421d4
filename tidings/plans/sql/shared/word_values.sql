-- Each word of each distinct text of the enclosing query's "messages", with its value in context.
WITH split AS (
    SELECT text, hash(text) AS text_key, regexp_extract_all({{cleaned_text}}, '[^ ]+') AS words
    FROM (SELECT DISTINCT text FROM messages WHERE text IS NOT NULL)
),
words AS (
    SELECT text_key, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
entries AS (
    SELECT text_key, word, place, valence,
        CASE WHEN valence IS NULL AND kind = 'booster' THEN b ELSE 0 END AS step,
        CASE WHEN valence IS NULL AND kind = 'negator' THEN -0.74 ELSE 1 END::DOUBLE AS flip,
        min(place) FILTER (word = 'but') OVER (PARTITION BY text_key) AS first_but
    FROM words
    LEFT JOIN lexicon ON lexicon.tok = word
    LEFT JOIN word_modifiers ON word_modifiers.tok = word
)
SELECT text_key, word, valence,
    coalesce(
        (valence + sign(valence) * (
            lag(step, 1, 0) OVER w + 0.95 * lag(step, 2, 0) OVER w + 0.9 * lag(step, 3, 0) OVER w
        ))
        * lag(flip, 1, 1) OVER w * lag(flip, 2, 1) OVER w * lag(flip, 3, 1) OVER w
        * CASE WHEN place < first_but THEN 0.5 WHEN place > first_but THEN 1.5 ELSE 1 END,
        0
    )::DECIMAL(24, 12) AS value
FROM entries
WINDOW w AS (PARTITION BY text_key ORDER BY place)
