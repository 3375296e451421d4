WITH rules AS (FROM stream_rules)
SELECT post_id, text, created_at, list_sort(list_distinct(list(tag))) AS tags
FROM ({{rule_verdicts}}) JOIN ({{distinct_posts}}) USING (post_id)
WHERE matches
GROUP BY ALL
