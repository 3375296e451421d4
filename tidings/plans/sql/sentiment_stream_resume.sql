SELECT sentiment, count(*) FILTER (received_at < '2022-12-24') AS n_at_stop, count(*) AS n_final,
    count(DISTINCT line_id) AS distinct_lines
FROM ({{scored_lines}})
GROUP BY sentiment
