WITH rules AS (FROM stream_rules)
SELECT post_id, count(*) AS rule_count, list_sort(list_distinct(list(tag))) AS tags
FROM ({{rule_verdicts}})
WHERE matches
GROUP BY post_id
