WITH messages AS ({{wire_messages}}) SELECT * FROM ({{scored_messages}})
