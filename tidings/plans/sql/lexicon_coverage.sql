SELECT lang, count(*) AS posts, sum(tokens)::BIGINT AS tokens, sum(known_tokens)::BIGINT AS known_tokens,
    count(*) FILTER (tokens = 0) AS empty_posts,
    count(*) FILTER (tokens > 0 AND known_tokens = 0) AS unknown_posts,
    count(*) FILTER (sentiment = 'neutral') AS neutral_posts
FROM ({{scored_posts}})
GROUP BY lang
