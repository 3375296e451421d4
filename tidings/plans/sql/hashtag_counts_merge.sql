SELECT hashtag, "window", coalesce(held."count", 0) + coalesce(added."count", 0) AS "count",
    CASE
        WHEN held."count" IS NULL THEN 'inserted'
        WHEN added."count" IS NULL THEN 'unchanged'
        ELSE 'updated'
    END AS status
FROM ({{archived_counts}}) AS held FULL JOIN ({{wire_counts}}) AS added USING (hashtag, "window")
