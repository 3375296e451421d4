SELECT post_id, text, created_at, 'christmas' AS tag
FROM posts
WHERE regexp_matches({{lowered_text}}, '(^|[^a-z0-9_])christmas($|[^a-z0-9_])')
    AND lang = 'en'
    AND coalesce(ref_type, '') NOT IN ('quoted', 'replied_to', 'retweeted')
