FROM ({{wire_counts}}) ORDER BY "count" DESC
