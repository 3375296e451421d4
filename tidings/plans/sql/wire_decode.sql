SELECT line_id, well_formed, text, created_at FROM ({{wire_messages}})
