SELECT line_id, message_id, author_id, lang, text, created_at, place_id, ref_types, ref_ids, rule_tags
FROM ({{feed_messages}})
