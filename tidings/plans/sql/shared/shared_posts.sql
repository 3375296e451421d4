-- The pairs of the enclosing query's "uses" that share at least two posts, both ways round.
SELECT one.hashtag AS a, other.hashtag AS b, count(*) AS together
FROM uses AS one JOIN uses AS other ON one.post_id = other.post_id AND one.hashtag <> other.hashtag
GROUP BY ALL
HAVING count(*) >= 2
