SELECT unnest(CASE WHEN len(tags) = 0 THEN ['untagged'] ELSE tags END) AS tag, line_id, text, created_at
FROM (SELECT *, list_distinct([t FOR t IN rule_tags IF t <> '']) AS tags FROM ({{feed_messages}}))
