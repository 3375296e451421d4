WITH messages AS ({{wire_messages}})
{{minute_overview}}
