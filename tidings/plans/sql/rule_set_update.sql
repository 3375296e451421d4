SELECT rule_id, tag, keywords, lang, excluded_ref_types
FROM (SELECT *, 'add' AS change_kind FROM stream_rules UNION ALL BY NAME FROM rule_changes)
QUALIFY change_kind = 'add'
    AND row_number() OVER (PARTITION BY rule_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
