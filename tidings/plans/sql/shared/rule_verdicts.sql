-- Each distinct post with each of the enclosing query's "rules" that has one of its words.
SELECT post_id, received_at, rules.*,
    rules.lang IS NULL OR rules.lang IS NOT DISTINCT FROM post_lang AS in_language,
    in_language AND NOT coalesce(list_contains(excluded_ref_types, ref_type), false) AS matches
FROM (
    SELECT post_id, received_at, lang AS post_lang, ref_type,
        regexp_extract_all({{lowered_text}}, '[a-z0-9_]+') AS words
    FROM ({{distinct_posts}})
)
JOIN (SELECT *, [{{lowered_text}} FOR text IN keywords] AS lowered FROM rules) AS rules
    ON list_has_any(words, lowered)
