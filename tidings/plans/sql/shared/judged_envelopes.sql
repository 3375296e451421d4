SELECT *,
    CASE
        WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'blank'
        WHEN json_type(envelope) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN json_type(envelope, '$.data') IS DISTINCT FROM 'OBJECT' THEN 'no_data'
        WHEN NOT json_exists(envelope, '$.data.text') THEN 'no_text'
        WHEN NOT json_exists(envelope, '$.data.created_at') THEN 'no_created_at'
    END AS reason
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS envelope FROM feed_envelopes)
