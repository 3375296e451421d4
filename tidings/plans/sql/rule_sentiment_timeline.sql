SELECT tag, date_trunc('hour', created_at) AS hour_start, {{mood}}
FROM ({{scored_posts}}) JOIN ({{post_tags}}) USING (post_id)
GROUP BY ALL
