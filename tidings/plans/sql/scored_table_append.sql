FROM scored_archive
UNION ALL
SELECT (SELECT coalesce(max(row_id), 0) FROM scored_archive) + row_number() OVER (ORDER BY received_at, line_id),
    text, created_at, sentiment, {{float_scores}}
FROM ({{scored_lines}})
