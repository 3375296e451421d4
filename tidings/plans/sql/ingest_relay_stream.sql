SELECT text, sent_at AS created_at FROM ({{feed_messages}})
