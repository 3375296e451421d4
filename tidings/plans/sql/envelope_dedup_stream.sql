SELECT line_id, message_id, text, created_at
FROM ({{feed_messages}})
QUALIFY message_id IS NULL
    OR row_number() OVER (PARTITION BY message_id ORDER BY received_at, line_id) = 1
