SELECT author_id, username, location, url, min(seen_at) OVER author AS first_seen, seen_at AS last_seen,
    count(*) OVER author AS sightings
FROM author_profiles
WINDOW author AS (PARTITION BY author_id)
QUALIFY row_number() OVER (author ORDER BY seen_at DESC, profile_id DESC) = 1
