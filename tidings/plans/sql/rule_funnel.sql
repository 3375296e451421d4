WITH rules AS (FROM stream_rules),
hits AS (
    SELECT post_id, rule_id, in_language, matches,
        count(*) FILTER (matches) OVER (PARTITION BY post_id) AS matching_rules
    FROM ({{rule_verdicts}})
)
SELECT rule_id, tag, count(post_id) AS keyword_posts,
    count(*) FILTER (in_language) AS language_posts,
    count(*) FILTER (matches) AS delivered_posts,
    count(*) FILTER (matches AND matching_rules = 1) AS sole_posts
FROM rules LEFT JOIN hits USING (rule_id)
GROUP BY ALL
