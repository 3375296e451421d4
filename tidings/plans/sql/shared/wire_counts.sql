WITH messages AS ({{wire_messages}}) {{minute_counts}}
