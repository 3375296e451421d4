WITH resolved AS (
    SELECT *,
        [u FOR u IN json_extract(envelope, '$.includes.users[*]') IF (u ->> 'id') = author_id][1] AS author,
        [p FOR p IN json_extract(envelope, '$.includes.places[*]') IF (p ->> 'id') = place_id][1] AS place
    FROM ({{feed_messages}})
)
SELECT line_id, author_id, author ->> 'location' AS location, author ->> 'url' AS url,
    place_id, place ->> 'country' AS country, place ->> 'country_code' AS country_code
FROM resolved
