SELECT line_id, text, {{cleaned_text}} AS cleaned_text, created_at, sentiment, {{float_scores}}
FROM ({{scored_lines}})
