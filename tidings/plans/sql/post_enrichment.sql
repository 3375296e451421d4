WITH sightings AS (
    FROM author_profiles
    QUALIFY profile_id = max(profile_id) OVER (PARTITION BY author_id, seen_at)
)
SELECT post_id, post.author_id, location, url, country, country_code
FROM ({{distinct_posts}}) AS post
ASOF LEFT JOIN sightings ON sightings.author_id = post.author_id AND seen_at <= received_at
LEFT JOIN places USING (place_id)
