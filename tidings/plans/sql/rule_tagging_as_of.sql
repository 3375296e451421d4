WITH rules AS (
    SELECT *, '-infinity'::TIMESTAMPTZ AS changed_at, 0 AS change_id FROM stream_rules
    UNION ALL BY NAME
    FROM rule_changes WHERE change_kind = 'add'
)
SELECT post_id, rule_id, tag
FROM ({{rule_verdicts}}) AS hit
WHERE matches AND changed_at <= received_at AND NOT EXISTS (
    FROM rule_changes AS later
    WHERE later.rule_id = hit.rule_id
        AND (later.changed_at, later.change_id) > (hit.changed_at, hit.change_id)
        AND later.changed_at <= hit.received_at
)
