WITH rules AS (FROM stream_rules)
SELECT DISTINCT post_id, tag FROM ({{rule_verdicts}}) WHERE matches AND tag IS NOT NULL
