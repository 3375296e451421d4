WITH RECURSIVE
nodes AS MATERIALIZED (SELECT DISTINCT post_id, ref_post_id FROM posts),
traced(post_id, root_id, depth) AS (
    SELECT post_id, post_id, 0 FROM nodes
    WHERE ref_post_id IS NULL OR ref_post_id NOT IN (SELECT post_id FROM nodes)
    UNION ALL
    SELECT nodes.post_id, root_id, depth + 1 FROM traced JOIN nodes ON ref_post_id = traced.post_id
)
SELECT post_id, root_id, depth, thread_size
FROM nodes
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_id) AS thread_size FROM traced) USING (post_id)
