SELECT *, {{sent_time}} AS created_at
FROM (
    SELECT line_id, received_at, envelope,
        envelope ->> '$.data.id' AS message_id,
        envelope ->> '$.data.author_id' AS author_id,
        envelope ->> '$.data.lang' AS lang,
        envelope ->> '$.data.text' AS text,
        envelope ->> '$.data.created_at' AS sent_at,
        envelope ->> '$.data.geo.place_id' AS place_id,
        [entry ->> 'type' FOR entry IN json_extract(envelope, '$.data.referenced_tweets[*]')] AS ref_types,
        [entry ->> 'id' FOR entry IN json_extract(envelope, '$.data.referenced_tweets[*]')] AS ref_ids,
        [entry ->> 'tag' FOR entry IN json_extract(envelope, '$.matching_rules[*]')] AS rule_tags
    FROM ({{judged_envelopes}})
    WHERE reason IS NULL
)
