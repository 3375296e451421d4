WITH RECURSIVE
authored AS (FROM ({{distinct_posts}}) WHERE author_id IS NOT NULL),
arcs AS MATERIALIZED (
    SELECT giver.author_id AS giver, taker.author_id AS taker,
        1 / count(*) OVER (PARTITION BY giver.author_id) AS share
    FROM authored AS giver JOIN authored AS taker ON taker.post_id = giver.ref_post_id
    WHERE giver.author_id <> taker.author_id
),
authors AS MATERIALIZED (
    SELECT author_id, count(*) OVER () AS n, author_id NOT IN (SELECT giver FROM arcs) AS is_silent
    FROM (SELECT DISTINCT author_id FROM authored)
),
scores(step, author_id, score) AS (
    SELECT 0, author_id, 1 / n FROM authors
    UNION ALL
    SELECT step + 1, author_id,
        0.15 / n + 0.85 * (coalesce(passed, 0) + coalesce(sum(score) FILTER (is_silent) OVER (), 0) / n)
    FROM scores
    JOIN authors USING (author_id)
    LEFT JOIN (
        SELECT taker, sum(score * share) AS passed FROM scores JOIN arcs ON giver = author_id GROUP BY taker
    ) ON taker = author_id
    WHERE step < 20
)
SELECT author_id, score AS influence, count(taker) AS references_received
FROM scores LEFT JOIN arcs ON taker = author_id
WHERE step = 20
GROUP BY ALL
