SELECT country_code, created_at::DATE AS day, {{mood}}
FROM ({{scored_posts}}) LEFT JOIN places USING (place_id)
GROUP BY ALL
